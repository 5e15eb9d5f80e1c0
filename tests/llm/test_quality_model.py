"""Quality scores on held-out documents and odd rows."""

from panelcast.llm import quality_model, queries
from panelcast.sources.tables import load


def test_held_out_scores(spark, mid_dir):
    found = queries.quality_scores(spark, mid_dir).join(load(spark, mid_dir, "labels"), "doc_id").where("held_out").toPandas()
    assert len(found) > 70
    assert ((found.quality == 1) == (found.predicted == 1)).mean() > 0.95


def test_odd_rows(spark):
    good, bad = "some plain words in a line. " * 5, "MANY!! LOUD!! WORDS!! " * 5
    docs = spark.createDataFrame([(i, good if i % 4 else bad, "x") for i in range(80)] + [(None, None, "x"), (99, "", "x"), (99, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1) for i in range(80) if i % 4] + [(0, 0), (4, 0), (None, 1), (99, None), (5, 1)] + [(i, 0) for i in range(8, 80, 4)], "doc_id long, quality int")
    weights = quality_model.train(docs, labels)
    scores = [r.score for r in quality_model.rate(docs, weights).collect()]
    assert len(scores) == 83 and all(0 <= s <= 1 for s in scores)
    assert min(scores[i] for i in range(80) if i % 4) > 0.7 > 0.5 > max(scores[0:80:4])
    unlearned = quality_model.train(docs, labels.limit(0))
    assert quality_model.rate(docs, unlearned).where("score = 0.5").count() == 83
    assert quality_model.rate(docs.limit(0), weights).count() == 0
