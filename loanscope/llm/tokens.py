"""Token ids and greedy word-piece counts, computed once for each distinct word."""

from __future__ import annotations

import json
import os
import string
import unicodedata
from collections import deque
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from loanscope.llm.common import SPACE

# Entries of a cache; it starts anew when full, so memory is bounded.
CACHE_WORDS = 1_000_000


def split_words(text: str | None) -> list[str]:
    """The words of a text: runs without ASCII white space."""
    text = text or ""
    if text.isascii() and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return text.split()     # here Python knows no other white space
    for other in SPACE[1:]:
        text = text.replace(other, " ")
    return [w for w in text.split(" ") if w]


class WordCache:
    """Values of words, computed for all new words of a text together."""

    def __init__(self, compute: Callable[[list[str]], list], size: int = CACHE_WORDS):
        self.compute, self.size = compute, size
        self.known: dict[str, object] = {}

    def values_of(self, words: list[str]) -> list:
        values = list(map(self.known.get, words))
        missing = [i for i, value in enumerate(values) if value is None]
        if missing:
            new = list({words[i] for i in missing})
            if len(self.known) + len(new) > self.size:
                self.known.clear()
            found = dict(zip(new, self.compute(new)))
            self.known.update(found)
            for i in missing:
                values[i] = found[words[i]]
        return values


def read_vocabulary(path: str) -> str:
    """The content of a tokenizer file, to hand to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Token ids of words, as little-endian unsigned 32-bit integers.

    The tokenizer must mark word ends and drop white space.  It then treats
    letters and the punctuation behind them apart, so each run of letters is
    encoded once, whatever follows it, and many runs go through one call.  If its
    first steps only compose, lower-case and split texts, they are left out for
    runs of a to z, which they do not change.
    """

    # Steps that keep a run of the letters a to z as it is, and whole.
    HARMLESS = (
        {"type": "NFC"}, {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
        {"type": "Split", "pattern": {
            "Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    )

    def __init__(self, content: str, kept_words: int = CACHE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.model = self.plain = Tokenizer.from_str(content)
        described = json.loads(content)
        tokens, word_end = self.model.get_vocab(), described["model"]["end_of_word_suffix"]
        steps = [*((described["normalizer"] or {}).get("normalizers", [described["normalizer"]])),
                 *((described["pre_tokenizer"] or {}).get("pretokenizers", [described["pre_tokenizer"]]))]
        if {"type": "Lowercase"} in steps and all(step in self.HARMLESS for step in steps):
            self.plain = Tokenizer(self.model.model)    # both use one vocabulary
            self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.ends = np.zeros(max(tokens.values()) + 1, bool)
        self.ends[[i for token, i in tokens.items() if token.endswith(word_end)]] = True
        self.letters = WordCache(self._together, kept_words)
        self.others = WordCache(self._apart, kept_words)

    def __call__(self, words: list[str]) -> list[bytes]:
        stems = [w.rstrip(string.punctuation) for w in words]
        # Composing or lower-casing can turn a letter into one with a separate mark.
        stems = [s if (s if s.isascii() else unicodedata.normalize("NFC", s).lower()).isalpha() else ""
                 for s in stems]
        rest = self.others.values_of([w[len(s):] for w, s in zip(words, stems)])
        if self.plain is not self.model:
            stems = [s if s.islower() or not s.isascii() else s.lower() for s in stems]
        return [a + b for a, b in zip(self.letters.values_of(stems), rest)]

    def _apart(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.model.encode_batch_fast(words, add_special_tokens=False)]

    def _together(self, words: list[str]) -> list[bytes]:
        text = " ".join(words)
        model = self.plain if text.isascii() else self.model
        ids = np.array(model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        found, ends = ids.tobytes(), ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
        # Each word has at least one end; if one has more, or is empty, the cuts are unclear.
        if len(ends) != len(words) or "" in words:
            return self._apart(words)
        return [found[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def word_ids(content: str, kept_words: int = CACHE_WORDS) -> WordCache:
    """Token ids of words; a Python worker keeps them for its next tasks."""
    return WordCache(WordEncoder(content, kept_words), kept_words)


def word_end_vocabulary(content: str) -> tuple[list[str], str]:
    """Tokens of a byte-level vocabulary with word ends, and the word-end marker."""
    model = json.loads(content)["model"]
    return list(model["vocab"]), model["end_of_word_suffix"]


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in plain)}
    return [chr(moved.get(b, b)) for b in range(256)]


class PieceCounter:
    """Greedy longest-match word-piece counts in linear time.

    The vocabulary forms a trie.  A node's failure link leads to where matching
    goes on once the longest pieces of its string are popped, and ``popped`` is
    how many those are.  So a word is read once, and no piece is ever built.
    """

    END = "\0"

    def __init__(self, vocabulary: list[str], word_end: str):
        self.next: list[dict[str, int]] = [{}]
        final = {0: False}
        for token in [*vocabulary, word_end]:
            if token.endswith(word_end):
                token = token[:-len(word_end)] + self.END
            node = 0
            for c in token:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    final[len(self.next)] = False
                    self.next.append({})
                node = self.next[node][c]
            final[node] = True
        self.fail = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if final[node]:
                    # A word end of its own is no piece.
                    self.fail[node], self.popped[node] = 0, int(node != self.next[0][self.END])
                    continue
                n, z = self.popped[parent], self.fail[parent]
                while z >= 0 and c not in self.next[z]:
                    n, z = n + self.popped[z], self.fail[z]
                if z >= 0:
                    self.fail[node], self.popped[node] = self.next[z][c], n
        self.bytes = byte_characters()

    def count(self, word: str) -> int:
        """Pieces of a lower-cased word; 1 if the vocabulary cannot spell it."""
        spelled = "".join(self.bytes[b] for b in word.lower().encode("utf-8", "replace")) + self.END
        n, node = 0, 0
        for c in spelled:
            while c not in self.next[node]:
                if self.fail[node] < 0:
                    return 1
                n, node = n + self.popped[node], self.fail[node]
            node = self.next[node][c]
        while node > 0:
            if self.fail[node] < 0:
                return 1
            n, node = n + self.popped[node], self.fail[node]
        return n
