"""Collocations: phrases whose words stand together far more often than chance would have it.

Counting every run of two to five words of a large corpus takes more room than the
corpus itself, and nearly all of them are rare.  So tasks first summarise hashed
phrases, and the summaries of each hash partition are merged by the rule of Misra and
Gries: a summary holds more counters than the partition's mass divided by the least
count asked for, which guarantees that every phrase of that count survives.  A second
pass over the texts counts the survivors exactly.

Summaries are taken first of words, then of pairs, then of longer phrases, since a
frequent phrase consists of frequent ones.  Survivors travel as a bit table of fixed
size.  On a corpus that fills it up, later passes count more phrases than they must;
results stay the same.  Within a task phrases are told apart by hashes of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from panelcast.session import scratch_path

LONGEST = 5
#: Bits of the table of surviving phrases: 16 MB.
TABLE_BITS = 1 << 27
#: Bytes of text looked at together, and hashes gathered before they are summed up.
BLOCK, GATHERED = 1 << 20, 1 << 21

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BREAK, _LETTER = np.zeros(256, bool), np.ones(256, bool)
_BREAK[list(BREAKS)] = True
_LETTER[list(BLANKS + BREAKS)] = False
_BASE = 0x9E3779B97F4A7C15


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, as far as needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
                                  for base in (_BASE, pow(_BASE, -1, 1 << 64)))


class Words(NamedTuple):
    """The words of a block of text, in order."""
    text: bytes        # the block in lower case
    start: np.ndarray  # first byte of each word
    end: np.ndarray    # byte after each word
    piece: np.ndarray  # number of the piece that a word stands in
    lang: np.ndarray   # place of the text's language in ``names``
    names: list[str]
    hashed: np.ndarray
    seed: np.ndarray   # hash of the language


def read_words(batch: pa.RecordBatch, powers: _Powers) -> Iterator[Words]:
    """The words of a batch of (lang, text), in blocks that end where a piece ends."""
    texts = batch.column(1).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    coded = batch.column(0).dictionary_encode()
    langs, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    seeds = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names], np.uint64)
    ends = np.union1d(np.flatnonzero(_BREAK[data]), offsets)
    low = 0
    while low < len(data):
        at = np.searchsorted(ends, low + BLOCK)
        high = int(ends[at]) if at < len(ends) else len(data)
        part = _LOWER[data[low:high]]
        first, last = np.searchsorted(offsets, [low, high])
        fresh = np.zeros(len(part) + 1, bool)
        fresh[offsets[first:last] - low] = True
        fresh[[0, -1]] = True
        letter = _LETTER[part]
        start = np.flatnonzero(letter & (fresh[:-1] | ~np.r_[False, letter[:-1]]))
        end = np.flatnonzero(letter & (fresh[1:] | ~np.r_[letter[1:], False])) + 1
        piece = np.cumsum(fresh[:-1] | _BREAK[part], dtype=np.int32)[start]
        powers.reach(len(part))
        sums = np.r_[np.uint64(0), np.cumsum((part + np.uint64(1)) * powers.up[:len(part)])]
        hashed = _mix((sums[end] - sums[start]) * powers.down[start])
        lang = langs[np.searchsorted(offsets, start + low, "right") - 1]
        yield Words(part.tobytes(), start, end, piece, lang, names, hashed, seeds[lang])
        low = high


def _has(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in a table."""
    place = hashed & np.uint64(TABLE_BITS - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def phrases(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: whether a phrase starts at each word, and its hash, which depends on the language."""
    hashed = _mix(words.hashed ^ words.seed)
    yield 1, np.ones(len(hashed), bool), hashed
    for size in range(2, LONGEST + 1):
        if len(hashed) < 2:
            return
        hashed = _mix(hashed[:-1] * np.uint64(_BASE) + words.hashed[size - 1:])
        yield size, words.piece[:len(hashed)] == words.piece[size - 1:], hashed


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def merge_summaries(summaries: list[tuple[np.ndarray, np.ndarray]], least: int) -> np.ndarray:
    """Keys that can have ``least`` occurrences in all summaries together, and all that do.

    Whenever more counters are held than the mass divided by ``least``, the count of
    the first one too many is taken off every counter.  Together these deductions stay
    below ``least``.
    """
    capacity = sum(int(counts.sum()) for _, counts in summaries) // least + 1
    keys, counts, deducted = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for more, times in summaries:
        keys, counts = _added(np.r_[keys, more], np.r_[counts, times])
        if len(keys) > capacity:
            excess = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            kept = counts > excess
            keys, counts, deducted = keys[kept], counts[kept] - excess, deducted + excess
    return keys[counts + deducted >= least]


def _survivors(texts: DataFrame, lengths: range, least: int, table: np.ndarray | None, parts: int) -> np.ndarray:
    """The bit table of phrases of these lengths that can be frequent, joined with ``table``."""
    shift = np.uint64(64 - (parts - 1).bit_length())
    held = texts.sparkSession.sparkContext.broadcast(table)

    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part = keys >> shift
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, int)
        ends = np.r_[cuts[1:], len(part)]
        return pa.record_batch({"part": part[cuts].astype(np.int32),
                                "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                                "counts": pa.array([counts[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, known = _Powers(), held.value
        keys, counts, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
        for batch in batches:
            for words in read_words(batch, powers):
                inner = None
                for size, valid, hashed in phrases(words):
                    if size < lengths[0]:
                        inner = valid & _has(known, hashed)
                    if size in lengths:
                        for ahead in range(size - lengths[0] + 2 if inner is not None else 0):
                            valid = valid & inner[ahead:ahead + len(valid)]
                        waiting.append(hashed[valid])
                if sum(map(len, waiting)) > GATHERED:
                    new = np.concatenate(waiting)
                    keys, counts = _added(np.r_[keys, new], np.r_[counts, np.ones(len(new), np.int64)])
                    waiting = []
                    if len(keys) > GATHERED:
                        yield rows(keys, counts)
                        keys, counts = keys[:0], counts[:0]
        new = np.concatenate([keys[:0], *waiting])
        yield rows(*_added(np.r_[keys, new], np.r_[counts, np.ones(len(new), np.int64)]))

    def merge(group: pa.Table) -> pa.Table:
        columns = [[np.frombuffer(v, kind) for v in group.column(name).to_pylist()]
                   for name, kind in (("keys", np.uint64), ("counts", np.int64))]
        place = merge_summaries(list(zip(*columns, strict=True)), least) & np.uint64(TABLE_BITS - 1)
        place.sort()
        cell = place >> np.uint64(6)
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, int)
        bits = np.uint64(1) << (place & np.uint64(63))
        bits = np.bitwise_or.reduceat(bits, first) if len(cell) else bits
        return pa.table({"cell": cell[first].astype(np.int32), "bits": bits.view(np.int64)})

    found = (texts.mapInArrow(summarise, "part int, keys binary, counts binary")
             .groupBy("part").applyInArrow(merge, "cell int, bits long")
             .groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(TABLE_BITS // 64, np.uint64) if table is None else table.copy()
    cells = found.column("cell").to_numpy()
    table[cells] |= found.column("bits").to_numpy().view(np.uint64)
    return table


def _gathered(texts: DataFrame) -> DataFrame:
    """The texts in no more partitions than there are cores.

    A task passes on each frequent phrase once, however much text it reads.  Many small tasks
    would repeat nearly all phrases each, and a larger corpus has both more tasks and more phrases.
    """
    return texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)


def count_phrases(documents: DataFrame, least: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """Every phrase of one to five words with ``least`` occurrences in a language: lang, phrase, size, n.

    Text is taken in lower case (A-Z) and cut at the signs .,;:!? and line ends; words are
    separated by blanks and tabs.  A row of size 0 has the number of all words of a
    language.  A null language is ``und``; a null or empty text has no words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    parts = 1 << (4 * texts.rdd.getNumPartitions() - 1).bit_length()
    texts = _gathered(texts)
    table = None
    for lengths in (range(1, 2), range(2, 3), range(3, LONGEST + 1)):
        table = _survivors(texts, lengths, least, table, parts)
    held = spark.sparkContext.broadcast(table)

    def rows(counts: dict, words: dict) -> pa.RecordBatch:
        found = [(name, "", 0, n) for name, n in words.items()] + list(map(tuple, counts.values()))
        columns = list(zip(*found, strict=True)) or [()] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                               names=["lang", "phrase", "size", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, known, counts, total = _Powers(), held.value, {}, {}
        for batch in batches:
            for words in read_words(batch, powers):
                for i, n in zip(*np.unique(words.lang, return_counts=True)):
                    total[words.names[i]] = total.get(words.names[i], 0) + int(n)
                for size, valid, hashed in phrases(words):
                    place = np.flatnonzero(valid & _has(known, hashed))
                    keys, first, times = np.unique(hashed[place], return_index=True, return_counts=True)
                    for key, at, n in zip(keys.tolist(), place[first].tolist(), times.tolist()):
                        if key in counts:
                            counts[key][3] += n
                        else:
                            run = words.text[words.start[at]:words.end[at + size - 1]].replace(b"\t", b" ")
                            phrase = b" ".join(w for w in run.split(b" ") if w).decode(errors="replace")
                            counts[key] = [words.names[words.lang[at]], phrase, size, n]
                if len(counts) > GATHERED // 4:
                    yield rows(counts, total)
                    counts, total = {}, {}
        yield rows(counts, total)

    return (texts.mapInArrow(count, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(f"size = 0 or n >= {int(least)}"))


def rank_collocations(documents: DataFrame, least: int = 100, most: int = 2000, text: str = "text",
                      lang: str = "lang") -> DataFrame:
    """The ``most`` strongest collocations of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of a occurrences, cut into a first part of l and a rest of r, scores
    1000 a n / (l r) among n words; its weakest cut counts.  A phrase that never occurs
    outside a longer one is left out.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    saved = scratch_path(spark, "collocations")
    count_phrases(documents, least, text, lang).write.parquet(saved)
    counts = spark.read.parquet(saved)
    words = F.split("phrase", " ")

    def part(start: int | str, size: int | str) -> str:
        return f"array_join(slice(words, {start}, {size}), ' ')"

    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    inner = (found.where("size > 2").select("lang", "a", "size", "words", F.expr("explode(sequence(2, size - 1)) as inner"))
             .select("lang", "a", "words", "inner", F.expr("explode(sequence(1, size - inner + 1)) as start"))
             .groupBy("lang", F.expr(part("start", "inner")).alias("phrase")).agg(F.max("a").alias("within")))
    apart = found.join(inner, ["lang", "phrase"], "left").where("within is null or within < a")
    cut = apart.select("lang", "phrase", "a", "size", "words", F.expr("explode(sequence(1, size - 1)) as k")).select(
        "lang", "phrase", "a", "k", F.expr(part(1, "k")).alias("first"), F.expr(part("k + 1", "size - k")).alias("rest"))
    total = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    known = counts.where("size > 0")
    scored = (cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(total, "lang")
              .withColumn("score", F.expr("(1000 * cast(a as decimal(18)) * cast(total as decimal(18)))"
                                          " div (cast(l as decimal(18)) * cast(r as decimal(18)))")))
    weakest = (scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", F.col("total").alias("n"), "cut.l", "cut.r", "cut.score"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each bucket first, so that no language is ranked whole in one task.
    bucket = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    return (weakest.withColumn("rank", F.row_number().over(bucket)).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
