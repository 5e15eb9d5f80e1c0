"""Find licence texts by an exact set-similarity join of templates and text blocks.

A template is a licence notice or name; a block is any run of as many words as the
template has.  A block matches if it holds the required share of the template's
distinct words.  Words are ordered by how many documents have them, rarest first: a
matching block must hold one of the first few (the prefix), so most documents are
set aside after a look for those.  Texts too short, or without enough of the
template's words, go next; what is left is compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from panelcast.llm.columns import text_function, unused
from panelcast.llm.decontaminate import normal_words


@dataclass(frozen=True)
class Template:
    """``exact``: the words must stand in the template's own order, without others between."""

    label: str
    text: str
    exact: bool = False


#: Names and standard notices of common licences.
TEMPLATES = (
    Template("gpl", "GNU General Public License", True),
    Template("apache", "Apache License", True),
    Template("cc-by", "CC BY", True),
    Template("mit", "MIT License", True),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files, to deal in the Software without restriction"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
             "http://www.apache.org/licenses/LICENSE-2.0"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
             "Public License as published by the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
             "the following conditions are met"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

MATCHES = StructType([StructField("n_words", LongType()), StructField("matches", ArrayType(StructType([
    StructField("label", StringType()), StructField("first_word", LongType()), StructField("share", DoubleType()),
    StructField("exact", BooleanType())])))])


class Pattern:
    """A template prepared for the join, given the number of documents with each word."""

    def __init__(self, template: Template, found_in: dict[bytes, int], threshold: float):
        self.label, self.exact = template.label, template.exact
        self.words = normal_words(template.text.encode())
        self.distinct = set(self.words)
        self.needed = len(self.distinct) if template.exact else ceil(threshold * len(self.distinct))
        order = sorted(self.distinct, key=lambda w: (found_in.get(w, 0), w))
        self.prefix = order[:len(order) - self.needed + 1]

    def matches(self, words: list[bytes], present: set[bytes]) -> list[tuple[int, float]]:
        """(first word, share of the template) of its matches; of blocks that overlap, the best."""
        size = len(self.words)
        # The length, prefix and position filters: too short, none of the rarest words, too few of the later ones.
        if len(words) < self.needed or present.isdisjoint(self.prefix) or len(present & self.distinct) < self.needed:
            return []
        if self.exact:
            first = self.words[0]
            return [(at, 1.0) for at, word in enumerate(words) if word == first and words[at:at + size] == self.words]
        places = [i for i, word in enumerate(words) if word in self.distinct]
        held: dict[bytes, int] = {}
        found: list[tuple[int, int]] = []
        first = 0
        for i in places:
            held[words[i]] = held.get(words[i], 0) + 1
            while i - places[first] >= size:
                gone = words[places[first]]
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
                first += 1
            if len(held) >= self.needed:
                if found and places[first] < found[-1][0] + size:
                    if len(held) > found[-1][1]:
                        found[-1] = (places[first], len(held))
                else:
                    found.append((places[first], len(held)))
        return [(at, count / len(self.distinct)) for at, count in found]


def word_spread(documents: DataFrame, words: set[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many documents each of the few given words stands."""
    def start():
        return lambda value: [w.decode() for w in words.intersection(normal_words(value))]

    found = documents.select(F.explode(text_function(ArrayType(StringType()), start, binary=True)(F.col(text))).alias("word"))
    return {row["word"].encode(): row["count"] for row in found.groupBy("word").count().collect()}


def find_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, threshold: float = 0.8,
                  text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses``: label, first word, share and exactness of every match.

    Words are counted from 0; ``share`` is how much of the template's distinct words
    the block holds.  A null text has no words.  Columns of these names are replaced.
    """
    words = {w for t in templates for w in normal_words(t.text.encode())}
    spread = word_spread(documents, words, text)
    patterns = [p for t in templates if (p := Pattern(t, spread, threshold)).words]
    prefixes = {w for p in patterns for w in p.prefix}

    def start():
        def one(value: bytes) -> tuple[int, list]:
            own = normal_words(value)
            if prefixes.isdisjoint(own):
                return len(own), []
            present = set(own)
            return len(own), [(p.label, at, share, p.exact) for p in patterns for at, share in p.matches(own, present)]
        return one

    name = unused(documents, "_found")
    found = documents.withColumn(name, text_function(MATCHES, start, binary=True)(F.col(text)))
    return found.withColumns({"n_words": F.col(f"{name}.n_words"), "licenses": F.col(f"{name}.matches")}).drop(name)
