"""Near-duplicate groups against fingerprints and links computed one by one."""

import numpy as np
import pytest
import xxhash

from panelcast.llm import simhash
from panelcast.sources.tables import load


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points: dict[int, int], bits: int) -> dict[int, int]:
    group = {k: k for k in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (points[a] ^ points[b]).bit_count() <= bits and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_groups_match_plain_links(spark, small_dir):
    docs = load(spark, small_dir, "documents").select("doc_id", "text")
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    groups = plain_groups(prints, 2)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (f"{prints[k]:016x}", groups[k]) for k in prints}
    kept = simhash.keep_first(load(spark, small_dir, "documents"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def crowd(count: int) -> np.ndarray:
    """Random fingerprints, half of them within a few bits of a few hundred others."""
    rng = np.random.default_rng(0)
    far = rng.integers(0, 1 << 64, count // 2, np.uint64)
    near = far[rng.integers(0, 300, count - len(far))]
    for _ in range(3):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, len(near), np.uint64))
    return np.unique(np.concatenate([far, near]))


def plain_labels(points: np.ndarray, bits: int) -> np.ndarray:
    labels = np.arange(len(points))
    close = [np.flatnonzero(np.bitwise_count(points ^ p) <= bits) for p in points]
    while True:
        new = np.array([labels[c].min() for c in close])
        if (new == labels).all():
            return labels
        labels = new


@pytest.mark.parametrize("bits", [0, 2, 4])
def test_tree_loses_no_link(bits):
    points = crowd(6000)
    assert (simhash.link(points, bits) == plain_labels(points, bits)).all()


def test_links_over_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 200)
    points = crowd(4000)
    table = spark.createDataFrame([(int(p), i) for i, p in enumerate(points.view(np.int64))], "print long, first long")
    from panelcast.session import scratch_path
    edges = simhash.connect(simhash._links(table, 2), scratch_path(spark, "test"))
    labels = plain_labels(np.sort(points), 2)
    root = {int(p): int(p) for p in points.view(np.int64)} | {r.a: r.b for r in edges.collect()}
    groups: dict[int, set] = {}
    for p, r in root.items():
        groups.setdefault(r, set()).add(p)
    plain: dict[int, set] = {}
    for p, label in zip(np.sort(points).view(np.int64), labels, strict=True):
        plain.setdefault(int(label), set()).add(int(p))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, plain.values()))


def test_long_chain(spark):
    from panelcast.session import scratch_path
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    stars = {r.a: r.b for r in simhash.connect(edges, scratch_path(spark, "test")).collect()}
    assert stars == {i: 0 for i in range(1, 61)} | {101: 100}


def test_odd_rows(spark):
    rows = [(3, None, 1), (2, "", 1), (2, "", 1), (None, " \n", 1), (7, "Same text here now", 2), (7, "same TEXT here now", 2),
            (None, "quite other words stand here", 3), (None, "quite other words stand here", 3), (9, "word " * 100_000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found if r.fingerprint == "0" * 16} == {(3, 2), (2, 2), (None, 2)}
    kept = simhash.keep_first(docs).collect()
    assert sorted((r.doc_id or 0, r["print"]) for r in kept) == [(0, 3), (2, 1), (7, 2), (9, 4)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_groups_that_share_a_key_or_have_none(spark):
    rows = [(None, "these words stand alone in here", 1), (None, "quite other words were put there", 2), (None, "Quite other words were put there", 2),
            (5, "a third text about the weather", 3), (5, "one more on ships and harbours", 4), (6, "One more on ships and harbours", 4)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string, part int")).collect()
    assert sorted((r.part, r.doc_id) for r in kept) == [(1, None), (2, None), (3, 5), (4, 5)]
