"""Text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from loanscope.llm import (
    fingerprints,
    language,
    mixing,
    ngram_join,
    packing,
    pieces,
    privacy,
    quality,
    recompression,
    repeats,
    suffix_dedup,
)
from loanscope.llm.tokens import default_tokenizer, split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = " ".join(f"w{i}" for i in range(60))
# Null, empty and blank texts, repeated rows, copies, near copies, a very long text.
TEXTS = [
    None, "", " \t\n", "one", "one", LINE, LINE, LINE.replace("w30 ", "other "), "start " + LINE,
    "the cat and the dog. " * 400, "aaaa" * 60, "x" * 5000, "é😀 ünïcode " + LINE[:150],
    LINE.upper(), "\n".join(["same line here"] * 9),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "x") for i, t in enumerate(TEXTS)] + [(3, "one", "a", "x")]
    # Extra columns whose names clash with those the operators add.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, quality string") \
        .withColumn("score", F.lit("mine")).withColumn("spans", F.lit(1))


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts(docs, nothing):
    got = by_id(quality.assess(docs))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        grams = list(zip(words, words[1:], words[2:]))
        often = Counter(grams)
        repeated = {k + d for k, g in enumerate(grams) if often[g] > 1 for d in range(3)}
        m = got[i]["quality"]["measures"]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(repeated))
    assert got[14]["quality"]["measures"]["n_dup_lines"] == 8
    assert got[0]["quality"]["base_failed"] and not got[0]["quality"]["kept"]
    assert quality.assess(nothing).count() == 0


def test_fingerprints(docs):
    signed = docs.select("doc_id", fingerprints.signature(F.col("text")).alias("s"))
    got = {r["doc_id"]: r["s"] for r in signed.collect()}
    assert got[5] == got[6] and got[5] != got[7] and set(got[0]) == {None} == set(got[2])
    near = signed.alias("a").join(signed.alias("b"), F.col("a.doc_id") + 1 == F.col("b.doc_id")).select(
        "a.doc_id", fingerprints.likeness(F.col("a.s"), F.col("b.s")).alias("near"))
    near = {r["doc_id"]: r["near"] for r in near.collect()}
    assert near[5] == 1.0 and 0.4 < near[6] < 1.0 and near[8] == 0.0 and near[0] == 1.0


def test_texts_with_more_words_than_positions_fit(docs, monkeypatch):
    def found():
        return [tuple(r) for r in docs.orderBy("doc_id").select(
            fingerprints.signature(F.col("text")), quality.measures(F.col("text"))).collect()]

    usual = found()
    # A text of 2^24 words is too large for a test, so fewer positions fit here.
    monkeypatch.setattr(quality, "POSITION_BITS", 3)
    monkeypatch.setattr(fingerprints._Packed, "MOST", 8)
    assert found() == usual


def test_language(spark, docs, nothing):
    rows = [(1, "the cat and the dog of the house", "en"), (2, "der Hund und die Katze und das Haus", "de"),
            (3, "the men with the hats and the shoes", None), (4, "die Frau und der Mann", None),
            (5, "12 34", None), (6, None, None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(language.identify(labelled, language.learn(labelled)))
    assert [got[i]["lang_pred"] for i in range(1, 7)] == ["en", "de", "en", "de", "und", "und"]
    unlearned = language.identify(docs, language.learn(labelled.where("false")))
    assert {r["lang_pred"] for r in unlearned.collect()} == {"und"}
    assert language.identify(nothing, language.learn(labelled)).count() == 0


def test_mixing(spark, docs, nothing):
    rows = [(i, " ".join(["w"] * (5 + i % 40)), f"s{i % 4}") for i in range(2000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.shares(many).toPandas()
    assert got["copies"].between(0, 3).all() and len(got) == 2000
    taken = (got["copies"] * got["size"]).groupby(got["target"]).sum()
    sources = got.groupby("target")["row_id"].count() // 500
    assert np.allclose(taken, taken.index * sources, rtol=0.01)
    again = mixing.shares(many.repartition(7)).toPandas()
    assert dict(zip(got["row_id"], got["copies"])) == dict(zip(again["row_id"], again["copies"]))
    assert mixing.shares(docs).count() == len(TEXTS) + 1
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.shares(nothing).count() == 0


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(default_tokenizer())
    got = packing.pack(docs.where("doc_id <> 3"), width=64).toPandas()
    for i, group in got.sort_values("start").groupby("doc_id"):
        whole = np.frombuffer(b"".join(group["ids"]), "<u4").tolist()
        assert whole == [*model.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1]
    filled = got.groupby("sequence_id")["length"].sum()
    assert (filled.iloc[:-1] == 64).all()
    for _, group in got.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == [0, *group["length"].cumsum().tolist()[:-1]]
    assert packing.pack(nothing).count() == 0


def test_piece_counts_are_greedy(docs):
    import json

    with open(default_tokenizer(), encoding="utf-8") as file:
        vocabulary = set(json.load(file)["model"]["vocab"])

    def greedy(word):
        n = 0
        while word and word + "</w>" not in vocabulary:
            word = word[max(k for k in range(1, len(word) + 1) if word[:k] in vocabulary):]
            n += 1
        return n + bool(word)

    got = by_id(pieces.count_pieces(docs))
    for i, text in enumerate(TEXTS):
        if (text or "").isascii():
            assert got[i]["n_pieces"] == sum(greedy(w.lower()) for w in split_words(text))


def test_linked_groups(docs, nothing):
    got = by_id(ngram_join.link(docs, width=3, percent=90))
    assert [got[i]["component_id"] for i in range(len(TEXTS))] == [
        0, 1, 2, 3, 3, 5, 5, 5, 5, 9, 10, 11, 12, 5, 14]
    assert got[5]["n_shingles"] == 58 and got[3]["n_shingles"] == 1 and got[0]["n_shingles"] == 0
    assert ngram_join.link(nothing).count() == 0
    assert ngram_join.first_of_each(docs).count() == 10


def without_repeats(units, width, own):
    """Kept units of each text, by looking at every window in turn."""
    seen, out = {}, []
    for i, u in enumerate(units):
        gone = set()
        for a in range(len(u) - width + 1):
            if seen.setdefault(tuple(u[a:a + width]), (i, a)) < (i, a if own else 0):
                gone |= set(range(a, a + width))
        out.append(len(gone))
    return out


def test_repeated_words(docs, nothing):
    got = by_id(recompression.remove_repeats(docs))
    want = without_repeats([WORD.findall(t or "") for t in TEXTS], 13, own=False)
    assert [got[i]["n_removed"] for i in range(len(TEXTS))] == want
    assert recompression.remove_repeats(nothing).count() == 0


def test_repeated_bytes(docs, nothing):
    got = by_id(suffix_dedup.remove_repeats(docs))
    want = without_repeats([(t or "").encode() for t in TEXTS], 100, own=True)
    assert [got[i]["n_removed"] for i in range(len(TEXTS))] == want
    assert suffix_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("operator", [recompression, suffix_dedup])
def test_null_ids_keep_their_rows_where_texts_repeat_in_part(spark, operator):
    rows = [(1, LINE), (2, "start " + LINE), (None, "start " + LINE), (None, "alone")]
    got = operator.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = {r["n_removed"] for r in got if r["doc_id"] == 2}
    assert len(got) == 4 and removed != {0}
    assert {r["n_removed"] for r in got if r["doc_id"] is None} == removed | {0}


def test_only_linked_texts_are_dropped(spark):
    rows = [(None, "one"), (None, "two"), (7, "three"), (7, "four"), (8, "four"), (None, "four"), (9, "five")]
    got = ngram_join.first_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, got.collect())) == sorted(str(Row(doc_id=i, text=t)) for i, t in [
        (None, "one"), (None, "two"), (7, "three"), (7, "four"), (9, "five")])


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 34", None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, made, "").collect()] == [1]


@settings(max_examples=60, deadline=None)
@given(st.binary(min_size=1, max_size=40), st.integers(1, 12))
def test_suffix_array(block, times):
    data = block * times
    order = suffix_dedup.suffix_array(np.frombuffer(data, np.uint8))
    assert sorted(order) == list(range(len(data)))
    assert [data[i:i + 100] for i in order] == sorted(data[i:i + 100] for i in range(len(data)))


def test_personal_data(spark, docs, nothing):
    # Invented addresses and numbers.
    rows = [(0, "to a.b@c-d.example.com, 1.2.3.4.5 999.1.1.1, 4111 1111 1111 1111 or +1 (555) 010-9999."),
            (1, None), (2, "1" * 20000)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(privacy.find(made))
    assert [(s["kind"], rows[0][1][s["start"]:s["end"]]) for s in got[0]["spans"]] == [
        ("email", "a.b@c-d.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    assert got[1]["spans"] == [] == got[2]["spans"]
    clean = by_id(privacy.sanitised(made))
    assert clean[0]["text"] == "to <EMAIL>, <IP>.5 999.1.1.1, <CARD> or <PHONE>." and clean[1]["text"] is None
    assert privacy.find(docs).count() == len(TEXTS) + 1 and privacy.find(nothing).count() == 0


def test_terms_that_reveal(spark):
    # Invented names and addresses: one name always stands beside one address.
    rows = [(i, f"note {i}: write Zaphodia at z@corp.example please") for i in range(8)]
    rows += [(100 + i, f"note {i}: write someone at other{i}@corp.example please") for i in range(100)]
    rows += [(999, "Zaphodia was here")]
    got = by_id(privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[999]["text"] == "<TERM> was here"
    assert got[100]["text"] == "note 0: write someone at <EMAIL> please"


def test_names_beside_values_that_occur_once_are_found(spark):
    # Invented name, addresses and numbers; each value is in one text only.
    rows = [(i, f"{i}: the Zaphodia z{i}@corp.example") for i in range(3)]
    rows += [(10 + i, f"{i}: the Zaphodia +1 (555) 010-999{i}") for i in range(3)]
    rows += [(100 + i, f"the town {i}") for i in range(40)] + [(999, "Zaphodia was here")]
    got = by_id(privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[999]["text"] == "<TERM> was here" and got[100]["text"] == "the town 0"
    assert got[0]["text"] == "0: the <TERM> <EMAIL>" and got[10]["text"] == "0: the <TERM> <PHONE>"


def test_words_mostly_used_elsewhere_reveal_nothing_in_a_large_corpus(spark):
    # Invented texts: "harbour" stands beside one address in 5 of the 15 texts that hold it.
    rows = [(i, f"{i}: the harbour z@corp.example") for i in range(5)]
    rows += [(100 + i, f"the harbour of town {i}") for i in range(10)]
    rows += [(1000 + i, f"plain text {i}") for i in range(3000)]
    got = by_id(privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[100]["text"] == "the harbour of town 0"
    assert got[0]["text"] == "0: the harbour <EMAIL>"


def test_crc_of_pieces(docs):
    got = packing.pack(docs.where("doc_id = 3")).select("ids", F.crc32("ids").alias("c")).collect()
    assert all(zlib.crc32(r["ids"]) == r["c"] for r in got)


def test_large_group_of_near_copies_joins_without_all_pairs(spark):
    # Copies of one made-up text with random words changed, around the threshold.
    draw = random.Random(1)
    texts = []
    for _ in range(200):
        text = [f"w{i}" for i in range(120)]
        for _ in range(draw.randint(0, 7)):
            text[draw.randrange(120)] = f"x{draw.randrange(10 ** 6)}"
        texts.append(text)
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.link(docs).collect()} == dict(enumerate(group))


def test_promising_pairs_keep_the_best_of_each_component():
    pairs = pd.DataFrame({"a": range(1, 101), "b": 0, "component_a": [*range(1, 3)] * 50,
                          "component_b": 0, "likeness": np.linspace(0, 0.5, 100)})
    assert sorted(ngram_join.promising(pairs, 2)["a"]) == [97, 98, 99, 100]
    assert len(ngram_join.promising(pairs, 100)) == 100


def test_word_encoder_gives_the_ids_of_the_whole_text():
    """Texts of made-up characters: letters with marks, signs, digits, odd spaces."""
    from loanscope.llm.tokens import WordCache, WordEncoder, default_tokenizer, read_vocabulary, split_words

    encoder = WordEncoder(read_vocabulary(default_tokenizer()))
    cache, pick = WordCache(encoder), random.Random(5)
    signs = [*"abΣςİıßé'sdtll.,!?<|>01½ﬁ̸́ ​\x01\x85שׁיִ中カﾞ각😀\n\t    ", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(pick.choices(signs, k=pick.randint(0, 25)))
        whole = np.array(encoder.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert b"".join(cache.values_of(split_words(text))) == whole


def test_word_cache_keeps_no_more_words_than_asked():
    from loanscope.llm.tokens import WordCache

    cache = WordCache(lambda new: [w.upper() for w in new], 10)
    for i in range(50):
        assert cache.values_of(["often", f"w{i}", "often"]) == ["OFTEN", f"W{i}", "OFTEN"]
        assert len(cache.known) <= 10


def test_pairs_that_cannot_link_stay_in_their_root(spark):
    """Sets of 600 shingles with 420 in common (0.54 of the union), and a link of 570 (0.90)."""
    hashes = np.random.default_rng(3).integers(0, 2**16, 4000).astype("<u2")
    sets = [np.append(hashes[:420], hashes[420 + 180 * k:600 + 180 * k]) for k in range(12)]
    sets.append(np.append(sets[0][:570], hashes[-30:]))
    rows = spark.createDataFrame([(7, k, k) for k in range(13)], "key long, set_id long, component long")
    tokens = spark.createDataFrame([(k, bytearray(s.tobytes())) for k, s in enumerate(sets)],
                                   "set_id long, tokens binary")
    assert [tuple(r) for r in ngram_join._tree_pairs(rows, tokens, 80, 4).collect()] == [(7, 12, 0)]


def test_packing_leaves_the_tokens_where_they_are(spark):
    docs = spark.createDataFrame([(i, "some words", f"s{i % 3}") for i in range(20)],
                                 "doc_id long, text string, source string")
    plan = packing.pack(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_window_keys_are_deleted_once_they_are_compared(spark):
    docs = spark.createDataFrame([(1, LINE), (2, "more " + LINE)], "doc_id long, text string")
    surveyed = repeats.survey(docs, suffix_dedup._describe)
    known, _, found = repeats.suspects(surveyed)
    assert "keys" not in known.columns and known.count() == found.count() == 2
    with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist"):
        surveyed.collect()


def test_large_ids_stay_exact_beside_a_null_id(spark):
    low, high = 2**53 + 1, 2**53 + 3
    rows = [(low, "start " + LINE), (None, LINE), (None, LINE.replace("w58 ", "other ")), (high, "alone")]
    made = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for result in (ngram_join.link(made), packing.pack(made, source="text"),
                   recompression.remove_repeats(made), suffix_dedup.remove_repeats(made)):
        assert {r["doc_id"] for r in result.collect()} == {low, high, None}


def test_near_copies_without_ids_are_linked(spark):
    rows = [(None, LINE), (None, LINE.replace("w58 ", "other ")), (None, "alone"), (5, LINE + " end")]
    got = ngram_join.link(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r["component_id"]) for r in got) == ["5", "5", "5", "None"]


def test_ngrams_of_long_texts_are_counted_in_pieces():
    texts = ["Ein kürzerer Text, 12 mal.", "", "word " * 50]
    whole = language._counts(texts)
    for piece in (1, 7, 60):
        assert all((a == b).all() for a, b in zip(language._counts(texts, piece), whole))
    assert dict(zip(*map(np.ndarray.tolist, language._counts(["ab a"])))) == {
        97: 2, 98: 1, 32 << 21 | 97: 2, 97 << 21 | 98: 1, 98 << 21 | 32: 1, 97 << 21 | 32: 1,
        (32 << 21 | 97) << 21 | 98: 1, (97 << 21 | 98) << 21 | 32: 1, (32 << 21 | 97) << 21 | 32: 1}


def test_text_with_very_many_addresses(spark):
    # Made-up addresses; more of them than one block of running totals holds.
    text = " é ".join(f"{i % 256}.{i // 256}.0.1" for i in range(60_000))
    got = spark.createDataFrame([(text,)], "text string").select(
        F.filter(privacy.identifiers(F.col("text")), lambda s: s["kind"] == "ip").alias("s")).first()["s"]
    want = [m.span() for m in re.finditer(r"[0-9.]+", text)]
    assert [(s["start"], s["end"]) for s in got] == want
