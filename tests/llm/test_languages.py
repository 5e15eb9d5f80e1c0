"""Language identification: held-out accuracy, rejection and odd rows."""

from panelcast.llm import languages
from panelcast.llm.columns import held_out
from panelcast.sources.tables import load


def test_held_out_accuracy(spark, mid_dir):
    docs = load(spark, mid_dir, "documents").select("doc_id", "text", "lang")
    test = held_out("doc_id", 3, 1)
    found = languages.identify(docs, languages.train(docs.where(~test))).where(test).toPandas()
    assert len(found) > 250
    assert (found.lang == found.lang_pred).mean() > 0.98
    assert found.accepted.mean() > 0.99


def test_odd_rows(spark):
    # Sentences made up for the test.
    rows = [("en", "the house and the garden are old and quiet"), ("fr", "la maison et le jardin sont tranquilles"),
            ("en", "the house and the garden are old and quiet"), (None, "nothing is known"), ("fr", None)] * 20
    train = spark.createDataFrame(rows, "lang string, text string")
    model = languages.train(train)
    assert model.languages == ["en", "fr"]
    docs = spark.createDataFrame(
        [(None, 1.5, "x"), ("", 1.5, "x"), ("12 34 !!", None, None), ("the garden " * 50_000, 2.0, "y"), ("la maison", 2.0, "y")],
        "text string, score double, _language string")
    found = languages.identify(docs, model).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "fr"]
    assert [r._language for r in found] == ["x", "x", None, "y", "y"]
    assert [r.score for r in found[:3]] == [0.0] * 3
    assert not any(r.accepted for r in found[:3])


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    model = languages.train(empty)
    assert languages.identify(empty, model).count() == 0
    one = spark.createDataFrame([("some words",)], "text string")
    assert languages.identify(one, model).first().lang_pred == "und"


def test_language_of_long_texts_only(spark):
    # Sentences made up for the test.
    rows = [("en", "the house and the garden are old and quiet")] * 40 + [("fr", "la maison et le jardin sont tranquilles " * 1000)] * 40
    model = languages.train(spark.createDataFrame(rows, "lang string, text string"))
    found = languages.identify(spark.createDataFrame([("le jardin et la maison",)], "text string"), model).first()
    assert found.lang_pred == "fr" and found.accepted
