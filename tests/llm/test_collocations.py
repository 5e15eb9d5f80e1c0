"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter

import numpy as np

from panelcast.llm import collocations
from panelcast.sources.tables import load


def plain_collocations(rows, least, most):
    """The same ranking from counts of all phrases in one dictionary."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            run = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(run)
            for size in range(1, 6):
                counts.update((lang or "und", *run[i:i + size]) for i in range(len(run) - size + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    whole = set()
    for phrase, a in found.items():
        inner = phrase[1:]
        for i in range(len(inner)):
            for j in range(i + 2, len(inner) + 1):
                if j - i < len(inner) and a >= counts[phrase[0], *inner[i:j]]:
                    whole.add((phrase[0], *inner[i:j]))
    ranked = {}
    for phrase, a in found.items():
        if phrase not in whole:
            lang, inner, n = phrase[0], phrase[1:], words[phrase[0]]
            cuts = [(1000 * a * n // (counts[lang, *inner[:k]] * counts[lang, *inner[k:]]), k) for k in range(1, len(inner))]
            score, k = min(cuts)
            ranked.setdefault(lang, []).append((-score, -a, " ".join(inner).encode(), counts[lang, *inner[:k]],
                                                counts[lang, *inner[k:]], n))
    return sorted((lang, i + 1, text.decode(), -a, left, right, n, -score) for lang, entries in ranked.items()
                  for i, (score, a, text, left, right, n) in enumerate(sorted(entries)[:most]))


def as_rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_matches_plain_counting(spark, small_dir):
    docs = load(spark, small_dir, "documents").select("lang", "text")
    expected = plain_collocations([tuple(r) for r in docs.collect()], 4, 50)
    assert len(expected) > 100
    assert as_rows(collocations.rank_collocations(docs.repartition(5), 4, 50)) == expected


def test_more_partitions_do_not_repeat_phrases(spark):
    """Rows that leave the counting tasks: at most one per phrase and core, in however many partitions texts lie."""
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(640).selectExpr("'en' as lang", "'one two three' as text").repartition(8 * cores)
    counted = collocations.count_phrases(docs, 100)
    assert {r["phrase"]: r["n"] for r in counted.collect() if r["size"] == 3} == {"one two three": 640}
    assert collocations._gathered(docs).rdd.getNumPartitions() == cores
    assert collocations._gathered(spark.range(0, 9, 1, 2).toDF("text")).rdd.getNumPartitions() == 2


def test_odd_rows(spark):
    """Nulls, empty and very long texts, ties, other separators and a clashing column name."""
    random.seed(3)
    vocabulary = ["New", "york", "São", "paulo", "a b", "x" * 5000, "the"]
    long = " ".join(random.choice(vocabulary) for _ in range(3000))
    rows = [("en", long), (None, long.replace(" ", "\t ")), ("und", "new york, new\x0byork new\nyork"), ("en", None),
            ("fr", ""), ("de", "eins zwei drei vier fünf sechs " * 9), ("xx", "...,;"), ("de", "Eins  zwei\tdrei! " * 9)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, n int")
    assert as_rows(collocations.rank_collocations(docs, 5, 40)) == plain_collocations(rows, 5, 40)
    assert collocations.rank_collocations(docs.limit(0)).count() == 0


def test_blocks_end_at_pieces(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 64)
    import pyarrow as pa
    texts = ["one two three. four five " * 20, "", "six", "seven " * 40]
    batch = pa.record_batch({"lang": ["a", "b", "a", "b"], "text": texts})
    read = [(w.names[w.lang[i]], w.text[w.start[i]:w.end[i]].decode())
            for w in collocations.read_words(batch, collocations._Powers()) for i in range(len(w.start))]
    assert read == [(lang, word) for lang, text in zip("abab", texts) for word in re.findall(r"[^ .]+", text)]


def test_merging_keeps_every_frequent_key():
    """Also where most of the mass is keys that occur once."""
    draws = np.random.default_rng(5)
    parts = [np.r_[draws.integers(1000, 10**9, 4000), np.repeat(np.arange(7), 3)].astype(np.uint64) for _ in range(20)]
    kept = collocations.merge_summaries([np.unique(p, return_counts=True) for p in parts], 60)
    assert set(range(7)) <= set(kept.tolist())
    assert len(kept) <= sum(map(len, parts)) // 60 + 1


def test_score_is_exact_beyond_64_bits(spark, monkeypatch):
    big = 10**12 + 7
    counts = spark.createDataFrame([("en", "", 0, big * 10), ("en", "a b", 2, big - 4), ("en", "a", 1, big), ("en", "b", 1, big + 9)],
                                   "lang string, phrase string, size int, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    row = collocations.rank_collocations(counts).first()
    assert row["score"] == 1000 * (big - 4) * big * 10 // (big * (big + 9))
