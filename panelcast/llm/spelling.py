"""Spelling variants: words of a corpus that differ by one letter, and the form each goes back to.

Comparing every word with every other is out of the question, so words meet through
pivots.  The bigrams of all words have one order, rare ones first.  Each word names
two disjoint pivots among its rarest bigrams: a single edit leaves one of them whole,
and if the two words are near, that pivot is also among the rarest bigrams of the
other.  The edit then lies on one side of the pivot, so the other side is equal letter
by letter, and words only meet where it is.  All that meet are verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from panelcast.llm.columns import text_function
from panelcast.session import checkpoint_root, scratch_path

#: Letters of a word, in lower case; capitals beyond Z are letters of their own.
LETTERS = "a-zÀ-ÿ"
#: Words counted in a task before the counts are handed on, and texts read together.
GATHERED, SLICE = 1 << 19, 256


def count_words(documents: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of ``shortest`` letters with ``least`` occurrences in all texts: word, n.

    A word is a longest run of Latin letters, with A-Z in lower case.  A null or empty
    text has none.
    """
    pattern = re.compile(f"[{LETTERS}]{{{int(shortest)},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                for value in batch.column(0).slice(at, SLICE).cast(pa.binary()).to_pylist():
                    if value:
                        # Lower case of bytes changes A-Z alone.
                        counts.update(pattern.findall(value.lower().decode(errors="replace")))
                if len(counts) > GATHERED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return (documents.select(text).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def choose_pivots(places: list[tuple[int, int]], wanted: int = 2) -> list[int]:
    """Starts of ``wanted`` disjoint bigrams with the least sum of weights, from (start, weight) by start."""
    # best[k]: the cheapest choice of k bigrams so far, and the one without the last bigram read.
    best = [(0, [])] + [None] * wanted
    older, previous = list(best), None
    for start, weight in places:
        # A bigram one letter after the last one read overlaps it, so it extends the older choices.
        free = older if previous is not None and start - previous < 2 else best
        new = list(best)
        for k in range(1, wanted + 1):
            if free[k - 1] is not None and (new[k] is None or free[k - 1][0] + weight < new[k][0]):
                new[k] = (free[k - 1][0] + weight, [*free[k - 1][1], start])
        older, best, previous = best, new, start
    return best[wanted][1]


def meeting_points(word: str, rank: dict[str, int]) -> tuple[list[str], list[str], int]:
    """What a word is indexed by (from two pivots), what it is looked up by (from its rarest bigrams), and the last of these.

    ``rank`` orders all bigrams, rare ones first.  With one edit behind a bigram, the word up
    to the bigram's end is left, and so is one half of what follows; in the same way for an
    edit before it.  Each point holds what is left, its place and the length of the word looked up.
    """
    size = len(word)
    ranks = [rank[word[i:i + 2]] for i in range(size - 1)]
    last = sorted(ranks)[2]
    rarest = [(i, r) for i, r in enumerate(ranks) if r <= last]
    indexed, asked = [], []
    for points, starts, lengths in ((indexed, choose_pivots(rarest), (-1, 0, 1)), (asked, [i for i, _ in rarest], (0,))):
        for longer in lengths:
            for start in starts:
                # An edit behind the bigram: it starts at the same letter in both words.
                rest = size + longer - start - 2
                if rest >= 0:
                    place, end = f" {size + longer} {start}", start + 2
                    points.append(word[:end + rest // 2] + place)
                    points.append(word[:end] + "-" + word[max(0, size - rest + rest // 2):] + place)
                # An edit before it: as many letters follow in both words.
                rest = start + longer
                if rest >= 0:
                    place = f" {size + longer} -{rest}"
                    points.append(word[:rest // 2] + "-" + word[start:] + place)
                    points.append(word[max(0, start - rest + rest // 2):] + place)
    return indexed, asked, last


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, both ways: word, n, near, near_n.

    Words need four letters or more.
    """
    pairs = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("pair"))
    # At most 90 x 90 pairs of Latin letters.
    order = [r["pair"] for r in pairs.groupBy("pair").count().orderBy("count", "pair").collect()]
    held = words.sparkSession.sparkContext.broadcast({pair: i for i, pair in enumerate(order)})
    kind = StructType().add("pivots", ArrayType(StringType())).add("rarest", ArrayType(StringType())).add("last", IntegerType())

    def start():
        rank = held.value
        return lambda word: meeting_points(word, rank)

    placed = words.withColumn("points", text_function(kind, start)(F.col("word")))
    saved = scratch_path(words.sparkSession, "spelling")
    placed.write.parquet(saved)
    placed = words.sparkSession.read.parquet(saved)

    def side(points: str, *columns: Column) -> DataFrame:
        # Hashes are short to sort; what meets by chance fails the comparison.
        return placed.select(F.explode(f"points.{points}").alias("point"), *columns).withColumn("point", F.xxhash64("point"))

    indexed = side("pivots", F.col("word"), F.col("n"), F.col("points.last").alias("last"))
    asked = side("rarest", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("points.last").alias("near_last"))
    # A word's pivot is sure to be among the other's rarest bigrams where these reach as far as its own.
    met = indexed.join(asked, "point").where(
        (F.col("last") <= F.col("near_last")) & (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1))
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                      F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return met.select(both.alias("link")).select("link.*").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """The last form reached from each word; each step doubles the way followed."""
    checkpoint_root(forms.sparkSession)
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", "root", "next").checkpoint()
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """For each word its near words and the form it goes back to: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (of equals the first in code-point order), if it
    occurs ``ratio`` times as often or more; ``root`` is the last form in a row of forms, the
    word itself if it has none.  ``words`` has distinct words with their counts n.  An empty
    table gives no rows.
    """
    spark = words.sparkSession
    saved = scratch_path(spark, "words")
    words.select("word", "n").write.parquet(saved)
    words = spark.read.parquet(saved)
    near = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    form_n = -F.col("top.less")
    near = near.select("word", "n_near", F.when(form_n >= ratio * F.col("n"), F.struct(F.col("top.near").alias("form"),
                                                                                      form_n.alias("form_n"))).alias("top"))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                    "top.form", "top.form_n")
    kept = scratch_path(spark, "variants")
    found.write.parquet(kept)
    found = spark.read.parquet(kept)
    roots = _follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")
