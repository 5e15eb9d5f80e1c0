"""Licence matches against every block compared with every template."""

import re

from panelcast.llm import licenses, queries
from panelcast.llm.licenses import TEMPLATES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text: str | None) -> tuple[list, dict]:
    own, exact, best = words(text), [], {}
    for template in TEMPLATES:
        theirs = words(template.text)
        for at in range(len(own)):
            block = own[at:at + len(theirs)]
            if template.exact:
                if block == theirs:
                    exact.append((template.label, at))
            else:
                share = len(set(block) & set(theirs)) / len(set(theirs))
                if share >= 0.8:
                    best[template.label] = max(share, best.get(template.label, 0))
    return sorted(exact), best


def test_matches_plain_comparison(spark):
    notices = [t.text for t in TEMPLATES]
    texts = [None, "", "mit der license", "CC-BY, cc by cc\nby; MIT license", *notices, "x " * 30_000 + notices[4].upper(),
             " ".join(w for i, w in enumerate(notices[7].split()) if i % 7), " ".join(w for i, w in enumerate(notices[7].split()) if i % 3),
             " ".join(reversed(notices[6].split())), notices[8] + " " + notices[8], "free software: you can redistribute it"]
    docs = spark.createDataFrame([(t, "kept") for t in texts + texts[3:5]], "text string, label string")
    rows = licenses.find_licenses(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        exact, best = plain(row.text)
        assert row.n_words == len(words(row.text))
        assert sorted((m.label, m.first_word) for m in row.licenses if m.exact) == exact
        found = {}
        for match in row.licenses:
            if not match.exact:
                found[match.label] = max(match.share, found.get(match.label, 0))
        assert found == best
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_query(spark, small_dir):
    found = queries.license_findings(spark, small_dir).toPandas()
    assert len(found) == 200 and found.n_base.sum() > 0
