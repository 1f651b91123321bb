"""Token counts of documents under a word-piece vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.tokens import (
    PieceCounter,
    WordCache,
    default_tokenizer,
    read_vocabulary,
    split_words,
    word_end_vocabulary,
)


def count_pieces(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_pieces``, the greedy longest-match pieces of all words.

    Null and empty texts have none of either.  Input columns of these names are
    replaced; all others pass through.  ``vocabulary`` is a tokenizer file with
    a byte-level vocabulary that marks word ends.
    """
    tokens, word_end = word_end_vocabulary(read_vocabulary(vocabulary or default_tokenizer()))

    @F.pandas_udf("n_words long, n_pieces long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(tokens, word_end)
        cache = WordCache(lambda new: [counter.count(w) for w in new])
        for texts in batches:
            found = [cache.values_of(split_words(t)) for t in texts]
            yield pd.DataFrame({"n_words": [len(f) for f in found], "n_pieces": [sum(f) for f in found]})

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_pieces")]
    return docs.select(*kept, counts(F.col(text)).alias("_counts")).select(
        *kept, "_counts.n_words", "_counts.n_pieces")
