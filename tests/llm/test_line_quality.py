"""Line labels and counts against plain versions, and verdicts on held-out documents."""

import itertools
import math
import re

from hypothesis import given, settings, strategies as st

from panelcast.llm import line_quality, queries, style
from panelcast.llm.columns import held_out
from panelcast.sources.tables import load

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple:
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


@settings(max_examples=300, deadline=None)
@given(st.text("ab \n\t\x0b\x85é#|", max_size=80))
def test_counts(text):
    assert line_quality.counts(text) == plain_counts(text)


def weight(labels: tuple, scores: list[float], change: float) -> float:
    return sum(s for s, y in zip(scores, labels, strict=True) if y) - change * sum(a != b for a, b in itertools.pairwise(labels))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(-5, 5), min_size=1, max_size=7), st.floats(0, 3))
def test_chain_against_all_labellings(scores, change):
    every = list(itertools.product([False, True], repeat=len(scores)))
    best = max(weight(y, scores, change) for y in every)
    assert math.isclose(weight(tuple(line_quality.viterbi(scores, change)), scores, change), best, abs_tol=1e-9)
    mass = {y: math.exp(weight(y, scores, change)) for y in every}
    chances, changes = line_quality._marginals(scores, change)
    total = sum(mass.values())
    for i, chance in enumerate(chances):
        assert math.isclose(chance, sum(m for y, m in mass.items() if y[i]) / total, abs_tol=1e-9)
    assert math.isclose(changes, sum(m * sum(a != b for a, b in itertools.pairwise(y)) for y, m in mass.items()) / total, abs_tol=1e-9)


def test_held_out_verdicts(spark, mid_dir):
    docs, labels = load(spark, mid_dir, "documents"), load(spark, mid_dir, "labels")
    test = held_out("doc_id", 3, 0)
    model = line_quality.fit(style.labelled_sample(docs, labels.where(~test), "doc_id", "text", "quality", 500))
    known = docs.join(labels.where(test).withColumnRenamed("quality", "label"), "doc_id")
    rows = line_quality.judge(known, model).selectExpr("label", "quality.*")
    found = rows.where("not base_failed").toPandas()
    assert len(found) > 80
    assert found[found.label == 1].kept.mean() > 0.98
    assert found[found.label == 0].kept.mean() < 0.1


def test_odd_rows(spark, small_dir):
    texts = [None, "", "\n\n", "word " * 100_000, "few words"]
    docs = spark.createDataFrame([(t, 1) for t in texts * 2], "text string, quality int")
    model = line_quality.fit([("good words", 1)])
    found = [r.quality for r in line_quality.judge(docs, model).collect()]
    assert [q.n_words for q in found] == [0, 0, 0, 100_000, 2] * 2
    assert not any(q.kept for q in found)
    assert line_quality.judge(docs.limit(0), model).count() == 0
    assert queries.line_quality_verdicts(spark, small_dir).count() == 200
