"""Find passages of benchmark items in documents with an Aho-Corasick automaton.

Texts are normalised to lower-case words.  Every run of ten item words (a whole
item, if it is shorter) is a pattern of one automaton over words, which reads
each document once; its matches are mapped back to places in the original text.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from panelcast.llm.columns import text_function, unused
from panelcast.session import scratch_path

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
#: For each byte: itself in a word, lower-case, else a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

SPAN = StructType([StructField(n, LongType()) for n in ("first_word", "last_word", "start", "end")])
FOUND = StructType([StructField("n_words", LongType()), StructField("spans", ArrayType(SPAN)),
                    StructField("items", ArrayType(StringType()))])
#: Spans in order, those that overlap or touch made one.
MERGED = """aggregate(array_sort({spans}), slice({spans}, 1, 0), (done, s) ->
    if(size(done) > 0 and s.first_word <= element_at(done, -1).last_word + 1,
       array_append(slice(done, 1, size(done) - 1), named_struct(
           'first_word', element_at(done, -1).first_word, 'last_word', greatest(element_at(done, -1).last_word, s.last_word),
           'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end))),
       array_append(done, s)))"""


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


class Windows:
    """The patterns of some (item, text) rows: runs of ``size`` numbered words, each with its items."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        self.patterns: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in normal_words(text.encode())]
            for at in range(max(1, len(words) - size + 1) if words else 0):
                self.patterns.setdefault(tuple(words[at:at + size]), set()).add(item)

    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.patterns:
            return None
        built = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, items in self.patterns.items():
            built.add_word(words, (len(words), items))
        built.make_automaton()
        return built


def scan(text: bytes, vocabulary: dict[bytes, int], automaton: ahocorasick.Automaton | None) -> tuple:
    """Number of words, the merged spans that items cover, and the items."""
    words = normal_words(text)
    if automaton is None or not words:
        return len(words), [], []
    runs: list[list[int]] = []
    items: set[str] = set()
    for last, (size, found) in automaton.iter(tuple(vocabulary.get(w, 0) for w in words)):
        items.update(found)
        first = last - size + 1
        while runs and first <= runs[-1][1] + 1:
            first = min(first, runs.pop()[0])
        runs.append([first, last])
    if not runs:
        return len(words), [], []
    places = [m.span() for m in WORD.finditer(text.decode("utf-8", "replace"))]
    return len(words), [(a, b, places[a][0], places[b][1]) for a, b in runs], sorted(items)


def mark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 10, most_characters: int = 20_000_000) -> DataFrame:
    """Add ``n_words``, ``passages`` and ``passage_items`` to every document.

    ``passages`` are the stretches of words that lie in a window of an item, with
    their places in the text (code points, end exclusive); ``passage_items`` are
    the ids of the items with a window there, as text, sorted.  A null or wordless
    text has none; a null or wordless item matches nothing; items with a null id
    count under the empty id.  Columns of these names are replaced.

    One automaton holds the windows of up to ``most_characters`` of item texts.
    Larger benchmarks are scanned for in several passes, saved in between, so an
    executor never holds more than that.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text).alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // most_characters) or 1
    folder = scratch_path(spark, "decontamination")
    found, all_spans = [unused(documents, f"_found_{part}") for part in range(passes)], unused(documents, "_spans")
    for part, column in enumerate(found):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        held = spark.sparkContext.broadcast(Windows([(r["item"], r["text"]) for r in some], window))

        def start(held=held):
            vocabulary, automaton = held.value.vocabulary, held.value.automaton()
            return lambda value: scan(value, vocabulary, automaton)

        documents = documents.withColumn(column, text_function(FOUND, start, binary=True)(F.col(text)))
        if passes > 1:
            documents.write.parquet(f"{folder}/{part}")
            documents = spark.read.parquet(f"{folder}/{part}")
    spans = F.col(f"{found[0]}.spans")
    if passes > 1:
        documents = documents.withColumn(all_spans, F.flatten(F.array(*[f"{c}.spans" for c in found])))
        spans = F.expr(MERGED.format(spans=all_spans))
    return documents.withColumns({
        "n_words": F.col(f"{found[0]}.n_words"), "passages": spans,
        "passage_items": F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{c}.items" for c in found])))),
    }).drop(*found, *([all_spans] if passes > 1 else []))
