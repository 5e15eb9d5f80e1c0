"""Benchmark passages against windows compared one by one."""

import re

from panelcast.llm.decontaminate import mark_passages
from panelcast.sources.tables import load

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text: str | None, items: list[tuple]) -> tuple[int, set[int], list[str]]:
    own = words(text)
    hit, found = set(), set()
    for item, passage in items:
        theirs = words(passage)
        runs = {tuple(theirs[i:i + 10]) for i in range(max(1, len(theirs) - 9))} if theirs else set()
        for run in runs:
            for at in range(len(own) - len(run) + 1):
                if tuple(own[at:at + len(run)]) == run:
                    hit.update(range(at, at + len(run)))
                    found.add("" if item is None else str(item))
    return len(own), hit, sorted(found)


def check(docs, benchmark, **options):
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    rows = mark_passages(docs, benchmark, **options).collect()
    assert len(rows) == docs.count()
    for row in rows:
        count, hit, found = plain(row.text, items)
        marked = {i for s in row.passages for i in range(s.first_word, s.last_word + 1)}
        assert (row.n_words, marked, row.passage_items) == (count, hit, found)
        for span in row.passages:
            assert words(row.text[span.start:span.end]) == words(row.text)[span.first_word:span.last_word + 1]
    return rows


def test_matches_plain_windows(spark, small_dir):
    rows = check(load(spark, small_dir, "documents"), load(spark, small_dir, "benchmark"))
    assert any(r.passages for r in rows)


def test_odd_rows_and_several_passes(spark):
    # Questions made up for the test.
    long = " ".join(f"w{i}" for i in range(14))
    benchmark = spark.createDataFrame(
        [(10, long), (9, "Which É is it?"), (9, "Which É is it?"), (None, "null id item"), (3, None), (4, "..."), (5, "w2 w3")],
        "item_id int, text string")
    texts = [None, "", "?!", f"é, {long.upper()} -- which É is IT; w2", "x " * 50_000 + long, "null ID-item null id item", "w2 w3 w3 w2"]
    docs = spark.createDataFrame([(t, "kept") for t in texts + texts[3:4]], "text string, items string")
    once = check(docs, benchmark)
    assert [r["items"] for r in once] == ["kept"] * len(once)
    many = check(docs, benchmark, most_characters=20)
    assert sorted(map(str, once)) == sorted(map(str, many))
    assert all(not r.passages for r in check(docs, benchmark.limit(0)))
    assert mark_passages(docs.limit(0), benchmark).count() == 0
