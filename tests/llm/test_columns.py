"""Columns of the user's own stay, whatever their names."""

from panelcast.llm import byte_pairs, decontaminate, languages, licenses, secret_scan, simhash

HELPERS = ("_language", "_blob", "_found", "_found_0", "_spans", "_print", "_key", "_row", "_coded")


def test_columns_named_like_helpers_stay(spark):
    # Texts and the key in them are made up for the test.
    texts = ["the old house has a garden", "secret = abcdefghijklmnop and more", None]
    docs = spark.createDataFrame([(i, text, *[f"{c}{i}" for c in HELPERS]) for i, text in enumerate(texts)],
                                 ["doc_id", "text", *HELPERS])
    bench = spark.createDataFrame([("a", "old house"), ("b", "and more")], "item_id string, text string")
    model = languages.fit(["some words", "quelques mots"] * 10, ["en", "fr"] * 10)
    results = {
        "languages": languages.identify(docs, model), "secrets": secret_scan.find_secrets(docs)[0],
        "licenses": licenses.find_licenses(docs), "tokens": byte_pairs.encode_exactly(docs), "copies": simhash.keep_first(docs),
        "passages": decontaminate.mark_passages(docs, bench), "passes": decontaminate.mark_passages(docs, bench, most_characters=9)}
    expected = docs.drop("text").orderBy("doc_id").collect()
    for name, found in results.items():
        assert not set(found.columns) - set(docs.columns) & set(HELPERS), name
        assert found.select(expected[0].__fields__).orderBy("doc_id").collect() == expected, name
    once, thrice = (results[name].orderBy("doc_id").select("passages", "passage_items").collect() for name in ("passages", "passes"))
    assert once == thrice
