"""Near-duplicate groups by SimHash fingerprints and vantage-point trees.

Fingerprints that differ in a few bits link documents; linked documents form a
group.  Distinct fingerprints are dealt to the leaves of a vantage-point tree: a
node sends the fingerprints within a radius of its vantage point one way and the
others the other way.  By the triangle inequality a fingerprint has partners on
the far side only if it lies within the maximum distance of the border, so only
those also visit the neighbouring leaves.  Each leaf finds its links exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from panelcast.llm.columns import text_function, unused
from panelcast.session import scratch_path

#: Fingerprints of a leaf, roughly, and of the parts that one task splits it into.
LEAF, PART = 8192, 512
#: Sampled fingerprints for each leaf of the tree, and in all.
SAMPLED, MOST_SAMPLED = 64, 1 << 20


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), runs), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def grow(points: np.ndarray, leaf: int, rng: np.random.Generator) -> list[tuple]:
    """Nodes (vantage point, radius, near child, far child) of a tree; a child below 0 is leaf ~child."""
    nodes: list[tuple] = []
    leaves = 0

    def build(part: np.ndarray) -> int:
        nonlocal leaves
        if len(part) > leaf:
            vantage = part[rng.integers(len(part))]
            distance = np.bitwise_count(part ^ vantage)
            radius = int(np.median(distance))
            near = distance <= radius
            if near.all():
                radius -= 1
                near = distance <= radius
            if near.any():
                nodes.append(())
                own = len(nodes) - 1
                nodes[own] = (vantage, radius, build(part[near]), build(part[~near]))
                return own
        leaves += 1
        return -leaves

    build(points)
    return nodes


def route(nodes: list[tuple], points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(point, leaf) pairs: each point's own leaf and the later ones that may hold partners of it.

    Of two partners in different leaves, the one whose leaf comes first visits the other's.
    """
    found: list[tuple[np.ndarray, int]] = []

    def walk(at: int, rows: np.ndarray, own: np.ndarray) -> None:
        if not len(rows):
            return
        if at < 0:
            found.append((rows, ~at))
            return
        vantage, radius, near, far = nodes[at]
        distance = np.bitwise_count(points[rows] ^ vantage).astype(np.int16)
        inside = distance <= radius
        # Near leaves come first, so a point of the far side never goes back to them.
        left = np.where(own, inside, distance <= radius + bits)
        walk(near, rows[left], own[left])
        right = distance > radius - bits
        walk(far, rows[right], own[right] & ~inside[right])

    if nodes:
        walk(0, np.arange(len(points)), np.ones(len(points), bool))
    else:
        found.append((np.arange(len(points)), 0))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return (np.concatenate([rows for rows, _ in found]),
            np.concatenate([np.full(len(rows), leaf) for rows, leaf in found]))


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the groups of a[i] and b[i] have become one; a label is its group's first index."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]


def link(points: np.ndarray, bits: int) -> np.ndarray:
    """For each of the sorted distinct points, the index of the first point of its group."""
    labels = np.arange(len(points))
    rows, leaves = route(grow(points, PART, np.random.default_rng(5)), points, bits)
    order = np.argsort(leaves, kind="stable")
    rows = rows[order]
    for part in np.split(rows, np.flatnonzero(np.diff(leaves[order])) + 1):
        block = max(1, (1 << 21) // max(1, len(part)))
        for at in range(0, len(part), block):
            some = part[at:at + block]
            close = np.bitwise_count(points[some][:, None] ^ points[part][None, :]) <= bits
            a, b = np.nonzero(close)
            labels = _join(labels, some[a], part[b])
    return labels


def _links(distinct: DataFrame, bits: int) -> DataFrame:
    """Edges (a, b) between distinct fingerprints that connect just what chains of links connect."""
    spark = distinct.sparkSession
    count = distinct.count()
    leaves = -(-count // LEAF)
    share = min(1.0, SAMPLED * leaves / max(1, count), MOST_SAMPLED / max(1, count))
    drawn = distinct.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int(share * (1 << 30))).select("print")
    sample = np.sort(np.array([r[0] for r in drawn.collect()], np.int64)).view(np.uint64)
    each = max(1, len(sample) // max(1, leaves))
    tree = spark.sparkContext.broadcast(grow(sample, max(each, 2), np.random.default_rng(1)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False)
            rows, leaf = route(tree.value, points.view(np.uint64), bits)
            yield pa.RecordBatch.from_arrays([pa.array(leaf, pa.int64()), pa.array(points[rows])], ["leaf", "print"])

    def search(table: pa.Table) -> pa.Table:
        points = np.sort(table.column("print").to_numpy().view(np.uint64))
        first = link(points, bits)
        linked = first != np.arange(len(points))
        return pa.table({"a": points[linked].view(np.int64), "b": points[first[linked]].view(np.int64)})

    dealt = distinct.select("print").mapInArrow(deal, "leaf bigint, print bigint")
    return dealt.groupBy("leaf").applyInArrow(search, "a bigint, b bigint")


def _saved(table: DataFrame, folder: str, name: str) -> DataFrame:
    """The table as written to the shared folder: short lineage, nothing lost with an executor."""
    table.write.parquet(f"{folder}/{name}")
    return table.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")


def connect(edges: DataFrame, folder: str) -> DataFrame:
    """(a, b) for each node a of the edges but the smallest of its component, which is b.

    Each pass first points all larger neighbours of a node to the smallest one,
    then all smaller ones; components become stars in a few passes.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, step = None, 0
    while True:
        edges = _saved(edges, folder, f"edges-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        least = _saved(least, folder, f"least-{step}")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = _saved(large, folder, f"large-{step}")
        small = _saved(large.groupBy("a").agg(F.min("b").alias("least")), folder, f"small-{step}")
        edges = (large.join(small, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small).distinct())
        step += 1


def _hashed(text: str, shingle: int) -> Column:
    return text_function(LongType(), lambda: partial(fingerprint, shingle=shingle), binary=True)(F.col(text))


def _groups(prints: DataFrame, folder: str, bits: int) -> DataFrame:
    """(print, root, component_id) for each distinct fingerprint of the rows (key, print).

    ``root`` is a fingerprint that names the group; keys may be null or stand in several groups.
    """
    distinct = _saved(prints.groupBy("print").agg(F.min("key").alias("first")), folder, "distinct")
    roots = connect(_links(distinct, bits), folder).select(F.col("a").alias("print"), F.col("b").alias("root"))
    rooted = _saved(distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), folder, "rooted")
    firsts = _saved(rooted.groupBy("root").agg(F.min("first").alias("component_id")), folder, "firsts")
    return _saved(rooted.join(firsts, "root").select("print", "root", "component_id"), folder, "groups")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, bits: int = 2) -> DataFrame:
    """Key, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``component_id`` is the smallest key that chains of links reach, where a link
    is a difference of at most ``bits`` bits.  Texts that are null or have no
    words share fingerprint zero.  Repeated rows are repeated; a null key belongs
    to its group but never names it.
    """
    folder = scratch_path(documents.sparkSession, "near-duplicates")
    prints = _saved(documents.select(F.col(key).alias("key"), _hashed(text, shingle).alias("print")), folder, "prints")
    return prints.join(_groups(prints, folder, bits), "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, key: str = "doc_id", text: str = "text",
               shingle: int = 3, bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest key.

    Where rows repeat that key within the group, one of them stays.  A group
    whose keys are all null keeps one document.  The documents are saved with
    their fingerprints, so that each text is hashed once.
    """
    folder = scratch_path(documents.sparkSession, "near-duplicates")
    own, name, number = (unused(documents, c) for c in ("_print", "_key", "_row"))
    hashed = _saved(documents.withColumn(own, _hashed(text, shingle)), folder, "hashed")
    prints = hashed.select(F.col(key).alias("key"), F.col(own).alias("print"))
    # Of the fingerprints that the smallest key of a group has, the smallest.
    first = (prints.join(_groups(prints, folder, bits), "print").where(F.col("key").eqNullSafe(F.col("component_id")))
             .groupBy("root").agg(F.min("print").alias(own), F.first("component_id").alias("first"))
             .select(F.coalesce(F.col("first").cast("string"), F.lit("")).alias(name), own))
    rows = Window.partitionBy(name, own).orderBy(name)
    return (hashed.withColumn(name, F.coalesce(F.col(key).cast("string"), F.lit("")))
            .join(first, [name, own], "left_semi")
            .withColumn(number, F.row_number().over(rows)).where(F.col(number) == 1).drop(name, own, number))
