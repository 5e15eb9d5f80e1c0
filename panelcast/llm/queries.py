"""The operators of this package applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelcast.llm import (byte_pairs, collocations, decontaminate, hidden_markov, languages, licenses, line_quality,
                           private_data, quality_model, secret_scan, simhash, style, toxicity)
from panelcast.llm.columns import held_out
from panelcast.session import ship_package
from panelcast.sources.tables import load


def _documents(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """Key, text and the named columns of every document."""
    ship_package(spark)
    return load(spark, folder, "documents").select("doc_id", "text", *more)


def _joined(spans: str | Column, kind: str = "kind") -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s[kind], s["start"], s["end"])), ",")


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """A column n_<kind> for each kind: how many of the spans are of it."""
    own = F.transform(spans, lambda s: s["kind"])
    return [(F.size(own) - F.size(F.array_remove(own, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its token ids and of the text decoded from them."""
    coded = byte_pairs.decode_tokens(byte_pairs.encode_texts(_documents(spark, folder)))
    return coded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words that stand in benchmark passages, and the items they come from."""
    found = decontaminate.mark_passages(_documents(spark, folder), load(spark, folder, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("passage_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("passage_items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of assigned secrets, access keys and long hexadecimal runs, and all findings."""
    found, _ = secret_scan.find_secrets(_documents(spark, folder))
    base = ("assign", "access", "hex")
    return found.select("doc_id", *_counts("secrets", base),
                        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        _joined("secrets").alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: SimHash fingerprint and the smallest document id of its near-duplicate group."""
    return simhash.near_duplicates(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: predicted language, learned from two thirds of the labelled documents."""
    docs = _documents(spark, folder, "lang").withColumn("held_out", held_out("doc_id", 3, 1))
    model = languages.train(docs.where("not held_out"))
    return languages.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of words, symbols and repetitions, and whether its lines are content enough to keep it."""
    docs = _documents(spark, folder)
    sample = style.labelled_sample(docs, load(spark, folder, "labels"), "doc_id", "text", "quality", 1000)
    judged = line_quality.judge(docs, line_quality.fit(sample))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")
    return judged.select("doc_id", *[f"quality.{n}" for n in names])


def private_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of e-mail, IP, card and phone numbers of regular form, and all personal data found."""
    found = private_data.find_private_data(_documents(spark, folder))
    found = found.withColumn("regular", F.filter("private", lambda s: s["source"] == "pattern"))
    return found.select("doc_id", *_counts("regular", private_data.KINDS), F.sha2(_joined("regular"), 256).alias("base_sha256"),
                        _joined("private").alias("spans"))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Per document: chance that it is of good quality, learned from three quarters of the labelled documents."""
    held = held_out("doc_id", 4, 2)
    docs = _documents(spark, folder)
    weights = quality_model.train(docs, load(spark, folder, "labels").where(~held))
    return quality_model.rate(docs.withColumn("held_out", held), weights).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: log10 probability under word counts and a hidden Markov model of nine tenths of the documents."""
    held = held_out("doc_id", 10, 0)
    found = hidden_markov.score(_documents(spark, folder).withColumn("learn", ~held), "learn")
    return found.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places of licence names, and labels of all licence names and notices."""
    found = licenses.find_licenses(_documents(spark, folder)).withColumn("names", F.filter("licenses", lambda m: m["exact"]))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform("names", lambda m: m["first_word"])
    return found.select("doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels("names").alias("base_labels"), labels("licenses").alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def collocation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the 2,000 phrases whose words stand together most unusually often, of 100 occurrences or more."""
    return collocations.rank_collocations(_documents(spark, folder, "lang"), least=100, most=2000)


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Per document: chance that it is toxic, learned from two thirds of the labelled documents."""
    held = held_out("doc_id", 3, 1)
    docs = _documents(spark, folder)
    model = toxicity.train(docs, load(spark, folder, "labels").where(~held))
    return toxicity.rate(docs.withColumn("held_out", held), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
