"""Spelling variants against a comparison of every word with every other."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from panelcast.llm import spelling
from panelcast.sources.tables import load


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    links = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if near(a, b):
            links[a].append(b)
            links[b].append(a)
    form = {}
    for word, others in links.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(links[word]), counts.get(form[word])))
    return rows


def as_rows(frame):
    return {(r["word"], r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in frame.collect()}


def test_corpus_words(spark, small_dir):
    docs = load(spark, small_dir, "documents")
    counts = Counter()
    for row in docs.select("text").collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[0] or "")
        counts.update(w for w in re.findall("[a-zA-ZÀ-ÿ]+", text) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    found = spelling.count_words(docs)
    assert {tuple(r) for r in found.select("word", "n").collect()} == set(counts.items())
    some = dict(sorted(counts.items())[:2500])
    frame = spark.createDataFrame(list(some.items()), "word string, n long")
    assert as_rows(spelling.group_variants(frame)) == plain_variants(some)


@pytest.mark.parametrize("letters", ["ab", "aé", "abcdefg"])
def test_repeated_bigrams_and_ties(spark, letters):
    """Made-up words of few letters: every bigram repeats, and many counts are equal."""
    random.seed(7)
    words = {"".join(random.choices(letters, k=random.randint(4, 9))): random.choice([3, 3, 6, 12, 24, 48]) for _ in range(400)}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    assert as_rows(spelling.group_variants(frame)) == plain_variants(words)


def test_long_rows_of_forms(spark):
    """Each word's form is the next one, so the root is many steps away."""
    words = {"a" * (5 + i): 3 * 2 ** i for i in range(20)}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {r["root"] for r in spelling.group_variants(frame).collect()} == {"a" * 24}


def test_odd_texts(spark):
    rows = [(None,), ("",), ("Straße STRASSE straße ÉCOLE école",), ("x" * 100_000,), ("ab12cd",), ("street " * 3 + "Streets",)]
    docs = spark.createDataFrame([(r[0], 1) for r in rows], "text string, n int")
    found = {tuple(r) for r in spelling.count_words(docs, least=1).select("word", "n").collect()}
    assert found == {("straße", 2), ("strasse", 1), ("École", 1), ("école", 1), ("x" * 100_000, 1), ("street", 3), ("streets", 1)}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
    assert as_rows(spelling.group_variants(spelling.count_words(docs))) == {("street", None, "street", 3, 0, None)}
