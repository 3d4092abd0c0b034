"""Licence scan: a generalised suffix automaton over the words of licence templates.

Files are streamed through the automaton word by word, which gives for every
place the longest stretch ending there that some template contains.  Maximal
matches of one licence are chained over small gaps into covered spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.worker import small_batches
from quarry.session import read_table

# Names that state a licence by themselves, with the licence each stands for.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Opening or operative passages of the licences' standard notices.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation the rights "
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
    "whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this "
    "permission notice shall be included in all copies or substantial portions of the Software.",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
    "applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT "
    "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}

# Bytes that separate words become spaces; upper-case ASCII letters become lower-case.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of ASCII digits and letters and of all non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class LicenceAutomaton:
    """All word sequences that occur in any template, with the licences that each belongs to."""

    def __init__(self, templates: dict[str, str], names: dict[str, str]) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(label, words_of(t)) for label, t in templates.items()] + [(label, words_of(n)) for n, label in names.items()]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.labels: list[set[str]] = [set() for _ in self.next]
        for label, words in texts:
            state = 0
            for word in words:
                state = above = self.next[state][word]
                while above > 0:
                    self.labels[above].add(label)
                    above = self.link[above]
        ends = {}
        for name, label in names.items():
            state, words = 0, words_of(name)
            for word in words:
                state = self.next[state][word]
            ends.setdefault(state, []).append((len(words), label))
        self.names: list[list[tuple[int, str]]] = []
        for state in range(len(self.next)):
            found, above = [], state
            while above > 0:
                found.extend(ends.get(above, []))
                above = self.link[above]
            self.names.append(found)
        self.vocabulary = frozenset(w for _, words in texts for w in words)

    def _state(self, length: int) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of the string that ``parent`` and ``word`` make, split off if its state has longer ones."""
        state = self.next[parent][word]
        if self.length[state] == self.length[parent] + 1:
            return state
        copy = self._state(self.length[parent] + 1)
        self.next[copy], self.link[copy] = dict(self.next[state]), self.link[state]
        self.link[state] = copy
        while parent >= 0 and self.next[parent].get(word) == state:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, words: list[bytes], min_words: int) -> tuple[list[tuple[int, str]], list[tuple[int, int, set[str]]]]:
        """Places of licence names (start, licence), and maximal matches (start, end, licences) of ``min_words`` or more."""
        vocabulary, step, link, length = self.vocabulary, self.next, self.link, self.length
        places, matches = [], []
        state = matched = 0
        before = -2
        for i in [i for i, w in enumerate(words) if w in vocabulary]:
            if i != before + 1:
                if matched >= min_words:
                    matches.append((before + 1 - matched, before + 1, self.labels[state]))
                state = matched = 0
            word, was, held = words[i], state, matched
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            if held > matched and held >= min_words:
                matches.append((i - held, i, self.labels[was]))
            if word in step[state]:
                state, matched = step[state][word], matched + 1
            else:
                matched = 0
            for size, label in self.names[state]:
                if matched >= size:
                    places.append((i + 1 - size, label))
            before = i
        if matched >= min_words:
            matches.append((before + 1 - matched, before + 1, self.labels[state]))
        return places, matches


def chain_spans(matches: list[tuple[int, int, set[str]]], max_gap: int) -> list[tuple[str, int, int, int]]:
    """Chain each licence's matches over gaps of at most ``max_gap`` words: (licence, start, end, covered words)."""
    spans: dict[str, list[list[int]]] = {}
    for start, end, labels in matches:
        for label in labels:
            own = spans.setdefault(label, [])
            if own and start - own[-1][1] <= max_gap:
                own[-1][2] += end - max(start, own[-1][1])
                own[-1][1] = end
            else:
                own.append([start, end, end - start])
    return [(label, *span) for label, own in spans.items() for span in own]


def scan_licences(
    files: DataFrame,
    templates: dict[str, str] | None = None,
    names: dict[str, str] | None = None,
    min_words: int = 4,
    max_gap: int = 6,
    min_covered: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan whole texts for licence names and template passages.

    Returns the id column, ``n_words``, ``places`` (start word and licence of
    each name) and ``spans`` (licence, start and end word, covered words) of
    template passages with ``min_covered`` covered words or more.  A null text
    is an empty one and has no findings.  Repeated rows each give a row; an
    empty table gives none.
    """
    key_type = files.schema[id_column].dataType.simpleString()
    automaton = LicenceAutomaton(TEMPLATES if templates is None else templates, NAMES if names is None else names)
    place_type = pa.list_(pa.struct([("start", pa.int64()), ("licence", pa.string())]))
    span_type = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts, places, spans = [], [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                named, matches = automaton.scan(words, min_words)
                counts.append(len(words))
                places.append([{"start": s, "licence": x} for s, x in named])
                spans.append(
                    [
                        {"licence": x, "start": s, "end": e, "covered": c}
                        for x, s, e, c in chain_spans(matches, max_gap)
                        if c >= min_covered
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(places, place_type), pa.array(spans, span_type)],
                ["id", "n_words", "places", "spans"],
            )

    rows = files.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = (
        f"id {key_type}, n_words bigint, places array<struct<start: bigint, licence: string>>, "
        "spans array<struct<licence: string, start: bigint, end: bigint, covered: bigint>>"
    )
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes.

    ``score`` is 1 where a licence is named, else the best covered share of a
    template passage.
    """
    found = scan_licences(read_table(spark, folder, "documents"))
    named, quoted = F.col("places.licence"), F.col("spans.licence")
    starts = F.col("places.start")
    shares = F.transform("spans", lambda s: s["covered"] / (s["end"] - s["start"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(shares), F.lit(0.0))).alias("score"),
    )
