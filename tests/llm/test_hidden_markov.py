"""The language model against plain recursions, counts and sums."""

import itertools
import math
from collections import Counter

import numpy as np

from panelcast.llm import hidden_markov
from panelcast.llm.hidden_markov import Chain
from panelcast.sources.tables import load


def small_chain() -> Chain:
    return Chain.from_counts(np.array([3.0, 1]), np.array([[4.0, 1], [2, 5]]), np.array([[2.0, 1], [1, 1], [6, 1], [1, 7]]))


def plain(chain: Chain, text: list[int]) -> float:
    """Sum over all paths of states."""
    total = 0.0
    for path in itertools.product(range(2), repeat=len(text)):
        chance = chain.start[path[0]] * chain.emit[text[0], path[0]]
        for (a, b), word in zip(itertools.pairwise(path), text[1:], strict=True):
            chance *= chain.step[a, b] * chain.emit[word, b]
        total += chance
    return math.log10(total)


def test_forward_against_all_paths():
    texts = [[2, 3, 0], [0], [3, 3, 2, 1, 2, 0], [1, 0], [2, 3, 0]]
    found = small_chain().log10([np.array(t, np.uint16) for t in texts])
    assert np.allclose(found, [plain(small_chain(), t) for t in texts])


def test_passes_raise_the_likelihood():
    rng = np.random.default_rng(0)
    texts = [np.array([*(rng.choice([2, 3, 4]) + 3 * (i % 2) for _ in range(200)), 0], np.uint16) for i in range(20)]
    chain = Chain.random(np.bincount(np.concatenate(texts), minlength=8).astype(float), 2)
    before = -np.inf
    for _ in range(12):
        now = chain.log10(texts).sum()
        assert now > before - 1e-2 * abs(before if np.isfinite(before) else 0) - 1e-6
        before = now
        parts = [chain.expected(*block) for block in hidden_markov._pieces(texts)]
        assert math.isclose(sum(p[2].sum() for p in parts), sum(map(len, texts)))
        chain = Chain.from_counts(*(sum(p) for p in zip(*parts, strict=True)))
    # Two states part the two halves of the vocabulary, which halves the choice at each word.
    assert chain.log10(texts).sum() / sum(map(len, texts)) > -math.log10(3) - 0.08


def test_counts_and_base_scores(spark, small_dir, monkeypatch):
    monkeypatch.setattr(hidden_markov, "PART", 5000)
    docs = load(spark, small_dir, "documents").selectExpr("doc_id", "text", "doc_id % 5 > 0 as learn")
    odd = spark.createDataFrame([(None, None, None), (1000, "", True), (1000, "", True), (1001, "THE the the", False), (1002, "x " * 100_000, False)],
                                "doc_id long, text string, learn boolean")
    docs = docs.union(odd)
    tokens = [([*(r.text or "").encode().lower().split(), None], r) for r in docs.collect()]
    counts = Counter(t for words, r in tokens if r.learn for t in words)
    total = sum(counts.values())
    found = hidden_markov.score(docs, "learn").collect()
    assert len(found) == len(tokens)
    expected = sorted((r.doc_id or -1, len(words), sum(counts[t] > 0 for t in words), round(sum(
        math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in words), 4)) for words, r in tokens)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert {r.train_tokens for r in found} == {total}
    real = [r for r in found if r.doc_id is not None and r.doc_id < 1000]
    assert sum(r.score for r in real) > sum(r.base_score for r in real)


def test_every_word_has_chances_of_its_own(spark):
    # Made-up words of two subjects, one for each text; there are more of them than two bytes can number.
    rng = np.random.default_rng(0)
    texts = [" ".join(f"{'ab'[i % 2]}{n}" for n in rng.integers(0, 40_000, 400)) for i in range(2500)]
    docs = spark.createDataFrame([(i, t, i % 10 > 0) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    found = [r for r in hidden_markov.score(docs, "learn", states=2).collect() if r.doc_id % 10 == 0]
    # Knowing the subject halves the choice at each word.
    gain = sum(r.score - r.base_score for r in found) / sum(r.n_tokens for r in found)
    assert gain > 0.8 * math.log10(2)


def test_parts_share_words_in_few_rows(spark, monkeypatch):
    """However words are dealt to bins, all that parts know of a bin's words moves in one row each, and scores stay."""
    rng = np.random.default_rng(1)
    docs = spark.createDataFrame([(i, " ".join(f"w{n}" for n in rng.zipf(1.3, 60) % 5000), i % 5 > 0) for i in range(300)],
                                 "doc_id long, text string, learn boolean").repartition(3).localCheckpoint()
    parts = hidden_markov._numbered(docs.selectExpr("doc_id as key", "learn", "text")).where("words is not null").select("part", "words")
    dealt = hidden_markov._dealt(parts, 4).collect()
    assert len(dealt) <= 3 * 4
    assert (sorted((r.part, word, n) for r in dealt for word, n in zip(r.word, r.n, strict=True))
            == sorted((r.part, w.word, w.n) for r in parts.collect() for w in r.words))
    of_word = {(word, r.bin) for r in dealt for word in r.word}
    assert len(of_word) == len({word for word, _ in of_word})
    whole = {r.doc_id: r.score for r in hidden_markov.score(docs, "learn").collect()}
    monkeypatch.setattr(hidden_markov, "BIN", 200)
    binned = {r.doc_id: r.score for r in hidden_markov.score(docs, "learn").collect()}
    assert binned.keys() == whole.keys() and all(math.isclose(binned[i], whole[i], rel_tol=1e-9) for i in whole)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learn boolean")
    row = hidden_markov.score(docs, "learn").first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
    assert hidden_markov.score(docs.limit(0), "learn").count() == 0
