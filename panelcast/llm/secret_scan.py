"""Secret scans that read each version of a text once, kept in a ledger.

A blob is a text named by its SHA-256.  The ledger holds, for each blob, which
rules at which version have scanned it and what they found.  A scan takes the
blobs of all paths, reads only the pairs of blob and rule version that the ledger
lacks, and joins the findings back to every path that holds the blob.  All of it
is DataFrame and SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.llm.columns import unused
from panelcast.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has ``shortest`` characters or more.

    Give a changed rule a new ``version``: only then are known blobs read again.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: A private key's first line with all up to its last line; where that is missing, with the encoded lines that follow.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
               r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}+END [A-Z ]{0,40}PRIVATE KEY-----"
               r"|(?:\s*+(?:Proc-Type|DEK-Info): [^\n]*+)*+(?:(?:\s|\\[nr]|[\x22'>#|,])*+[A-Za-z0-9+/=]{16,}+)++(?:\s*+[A-Za-z0-9+/=]++\z)?)?")

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
)
#: Rows and findings that may be sent to every executor, about 50 MB.
MOST_SENT = 500_000
#: Characters that are redacted together, so that long texts take time in proportion to their length.
BLOCK = 1 << 15
FINDINGS = "array<struct<start:bigint,end:bigint,rule:string>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


def _blob(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def scan_new(documents: DataFrame, ledger: DataFrame, text: str = "text",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the pairs of blob and rule version that ``ledger`` lacks.

    Of a text that many rows hold, one copy is read.
    """
    # Grouped by name alone, texts are dealt once: the join with the ledger and the findings keep that layout.
    blobs = (documents.select(_blob(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    done = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    names = F.array(*[F.lit(r.name) for r in rules])
    due = (blobs.join(done, "blob", "left")
           .withColumn("rules", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))))
           .where(F.size("rules") > 0))
    hits = F.array(*[F.when(F.array_contains("rules", r.name), _matches(r)) for r in rules])
    # A match ends after all gaps and matches up to it; adding them up in rows suits any number of matches.
    before = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (due.select("blob", "rules", F.array_compact(hits).alias("hits"))
            .select("blob", "rules", F.explode_outer("hits").alias("hit"))
            .select("blob", "rules", "hit.rule", F.posexplode_outer(F.arrays_zip("hit.gaps", "hit.matches")).alias("at", "pair"))
            .select("blob", "rules", "rule", "at", F.col("pair.gaps").alias("gap"), F.col("pair.matches.size").alias("size"),
                    F.col("pair.matches.counts").alias("counts"))
            .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
            .groupBy("blob", "rules")
            .agg(F.collect_list(F.when(F.col("counts"), F.struct((F.col("end") - F.col("size")).alias("start"), "end", "rule")))
                 .cast(FINDINGS).alias("findings")))


def _matches(rule: Rule) -> Column:
    """Lengths of the rule's matches, which of them count, and lengths of the gaps between them."""
    def match(found: Column) -> Column:
        value = F.regexp_extract(found, rule.pattern, rule.group)
        return F.struct(F.length(found).alias("size"), (F.length(value) >= rule.shortest).alias("counts"))

    return F.when(F.col("text").rlike(rule.pattern), F.struct(
        F.lit(rule.name).alias("rule"), F.transform(F.split("text", rule.pattern, -1), F.length).alias("gaps"),
        F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), match).alias("matches")))


def find_secrets(documents: DataFrame, ledger: DataFrame | None = None, text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """The documents with a column ``secrets``, and the ledger rows that the scan adds.

    ``secrets`` lists start, end (code points, end exclusive) and kind of every
    finding, by start and then in the order of the rules.  A null text is an
    empty one.  Append the new rows to the ledger, and a later scan of the same
    or more documents reads only what is new.  A column ``secrets`` is replaced.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "secrets")
    known = ledger if ledger is not None else spark.createDataFrame([], LEDGER)
    scan_new(documents, known, text, rules).write.parquet(f"{folder}/new")
    new = spark.read.schema(LEDGER).parquet(f"{folder}/new")
    order = F.array(*[F.lit(r.name) for r in rules])
    name = unused(documents, "_blob")
    (known.unionByName(new).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("all"))
     .select(F.col("blob").alias(name), F.transform(F.array_sort(F.transform(
         F.filter("all", lambda f: F.array_contains(order, f["rule"])),
         lambda f: F.struct(f["start"].alias("start"), F.array_position(order, f["rule"]).alias("rank"), f["end"].alias("end"),
                            F.substring_index(f["rule"], "@", 1).alias("kind")))),
         lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), f["kind"].alias("kind"))).alias("secrets"))
     .where(F.size("secrets") > 0)
     .write.parquet(f"{folder}/findings"))
    findings = spark.read.parquet(f"{folder}/findings")
    size = findings.agg(F.count("*") + F.coalesce(F.sum(F.size("secrets")), F.lit(0))).first()[0]
    # Few findings go to the documents; with many, both are dealt by content.
    findings = F.broadcast(findings) if size <= MOST_SENT else findings
    found = (documents.drop("secrets").withColumn(name, _blob(text)).join(findings, name, "left").drop(name)
             .withColumn("secrets", F.coalesce("secrets", F.array().cast(findings.schema["secrets"].dataType))))
    return found, new


def redact(found: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of each finding in column ``secrets``; findings that overlap get one mark."""
    whole = F.col(text)

    def clean(block: Column) -> Column:
        begin = block["begin"]
        before = F.filter("secrets", lambda s: s["start"] < begin)
        own = F.filter("secrets", lambda s: (s["start"] >= begin) & (s["start"] < begin + BLOCK))

        def part(at: Column, size: Column) -> Column:
            return F.substring(block["text"], (at - begin + 1).cast("int"), size.cast("int"))

        def add(done: Column, secret: Column) -> Column:
            more = F.concat(done["text"], part(done["at"], secret["start"] - done["at"]), F.lit(mark))
            return F.struct(F.greatest(done["at"], secret["end"]).alias("at"),
                            F.when(secret["start"] >= done["at"], more).otherwise(done["text"]).alias("text"))

        # A finding may reach into the blocks after its own.
        start = F.struct(F.greatest(begin, F.coalesce(F.array_max(F.transform(before, lambda s: s["end"])), F.lit(0))).alias("at"),
                         F.lit("").alias("text"))
        return F.aggregate(own, start, add, lambda done: F.concat(done["text"], part(done["at"], F.lit(BLOCK))))

    begins = F.transform(F.sequence(F.lit(0), F.floor(F.length(whole) / BLOCK).cast("int")), lambda b: b.cast("long") * BLOCK)
    blocks = F.transform(begins, lambda b: F.struct(b.alias("begin"), F.substring(whole, (b + 1).cast("int"), F.lit(BLOCK)).alias("text")))
    return found.withColumn(text, F.when(F.size("secrets") > 0, F.array_join(F.transform(blocks, clean), "")).otherwise(whole))
