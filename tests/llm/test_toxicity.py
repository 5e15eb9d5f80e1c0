"""Toxicity scores: restored words, accuracy on held-out texts and odd rows.

All insults and their disguises here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from panelcast.llm import toxicity
from panelcast.llm.columns import held_out
from panelcast.llm.queries import toxicity_scores
from panelcast.sources.tables import load


@pytest.fixture(scope="module")
def model(spark, mid_dir):
    labels = load(spark, mid_dir, "labels").where(~held_out("doc_id", 3, 1))
    return toxicity.train(load(spark, mid_dir, "documents"), labels)


def test_restores_disguised_words(model):
    read = toxicity.reader(model.grams)
    for text, words in {
        "an 1d10t, m0ron": "an idiot moron",
        "the i d i o t and i.d.i.o.t": "the idiot and idiot",
        "idiooooot $tupid": "idiot stupid",
        "Plain words stay: well, 2024 x": "plain words stay well x",
        "the### of$$$ and%%%": "the of and",
        "": "", "... 12 %": "",
    }.items():
        assert read(text) == words.split(), text


def test_held_out_texts(spark, mid_dir):
    """Toxic English texts are found, clean ones are left alone."""
    found = (toxicity_scores(spark, mid_dir).where("held_out").join(load(spark, mid_dir, "labels"), "doc_id")
             .join(load(spark, mid_dir, "documents").select("doc_id", "lang"), "doc_id").where("lang = 'en'"))
    right = {r["toxic"]: r["share"] for r in found.groupBy("toxic").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[1] > 0.85 and right[0] > 0.98


def test_disguised_texts_score_as_plain_ones(spark, model):
    texts = ["of the idiot and stupid moron by the clown", "of the 1d1ot and s t u p i d m0ron by the cl0wn",
             "of the tion and here by the and", None, "", "a" * 300_000, "4 " * 100_000]
    docs = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "text string, words int")
    scores = [r["score"] for r in toxicity.rate(docs, model).orderBy("words").collect()]
    assert scores[0] > 0.7 and abs(scores[0] - scores[1]) < 0.05
    assert max(scores[2:]) < 0.5


def test_copies_prove_nothing_new(spark):
    """A word of one toxic text that was copied often marks no other text."""
    copied = [(i, "this passage was copied with the word marzipan in it", 1) for i in range(50)]
    others = [(100 + i, f"plain text number {'abcdefghij'[i % 10]} of many {'klmnopqrst'[i // 10]} here", 0) for i in range(100)]
    rows = spark.createDataFrame(copied + others, "doc_id long, text string, toxic int")
    learned = toxicity.train(rows.drop("toxic"), rows.drop("text"))
    assert learned.words.get("marzipan", 0.0) < 0.5


def test_learns_from_all_labels(spark):
    """Made-up texts; how sure a word is tells how many of them were read."""
    docs = spark.range(50_000).selectExpr("id as doc_id", "concat('w', translate(string(id), '0123456789', 'abcdefghij'), ' said marzipan') as text")
    learned = toxicity.train(docs, docs.selectExpr("doc_id", "1 as toxic"))
    assert learned.words["marzipan"] == pytest.approx(1 / (1 + 1.96 ** 2 / 50_000), abs=5e-6)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None), (1, 7)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert [r["score"] for r in toxicity.rate(docs, model).collect()] == [0.0, 0.0]
    assert toxicity.rate(docs.limit(0), model).count() == 0
