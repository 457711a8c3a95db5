"""Find licence texts with a suffix automaton over the words of known licences.

One automaton holds every run of words of all templates.  A document goes
through it word by word, which tells at each word the longest run that ends
there and occurs in some template.  Long runs of one template are chained
into spans, and a span that covers enough of its template names the licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Short names of licences, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The label of each licence and a sentence by which it is usually applied; then, if other licences or versions have
#: nearly the same sentence, the name that must stand in the text and the version that must be the next one after it.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license", "version 2.0"),
    ("apache-1.1", "Licensed under the Apache License, Version 1.1", "apache license", "version 1.1"),
    ("apache-1.1", "Licensed under the Apache Software License, Version 1.1", "apache software license", "version 1.1"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "attribution 4.0"),
    ("cc-by-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License", "attribution 3.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4.0"),
    ("cc-by-nc-3.0", "Licensed under CC BY-NC 3.0", "cc by nc 3.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4.0"),
    ("cc-by-sa-3.0", "Licensed under CC BY-SA 3.0", "cc by sa 3.0"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", "gnu general public license", "version 2"),
    ("gpl-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License", "gnu general public license", "version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "gnu general public license", "version 3"),
    ("gpl-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "gnu general public license", "version 3"),
    ("lgpl-2.1", "licensed under the GNU Lesser General Public License, version 2.1", "gnu lesser general public license", "version 2.1"),
    ("lgpl-2.1", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License", "gnu lesser general public license", "version 2.1"),
    ("lgpl-3.0", "licensed under the GNU Lesser General Public License, version 3", "gnu lesser general public license", "version 3"),
    ("lgpl-3.0", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License", "gnu lesser general public license", "version 3"),
    ("agpl-3.0", "licensed under the GNU Affero General Public License, version 3", "gnu affero general public license", "version 3"),
    ("agpl-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", "gnu affero general public license", "version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit-text", "Released under the MIT License"),
    ("mit-text", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license", "v. 2.0"),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", "mozilla public license", "version 1.1"),
)
#: Shorter runs of a template do not count.
LEAST_RUN = 3
#: Runs of one template belong together up to this many other words between them.
LARGEST_GAP = 8
#: A span names its licence from this share of the template on.
COVERED = 0.75


def words_of(text: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters; A-Z count as a-z."""
    return _WORD.findall(text.encode("utf-8", "surrogatepass").lower())


class Run(NamedTuple):
    """A longest common run: its words in the document (end exclusive) and its end in some templates."""

    start: int
    end: int
    state: int


class Automaton:
    """A suffix automaton of several word sequences."""

    def __init__(self, texts: list[list[bytes]]) -> None:
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(texts):
            last = 0
            for i, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].add((number, i))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, source: int, word: bytes, target: int) -> int:
        """The state for ``source`` followed by ``word`` alone, taken out of the longer ``target``."""
        if self.length[target] == self.length[source] + 1:
            return target
        twin = self._state(self.length[source] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = twin
        while source >= 0 and self.moves[source].get(word) == target:
            self.moves[source][word] = twin
            source = self.link[source]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:  # another text has been here
            return self._split(last, word, self.moves[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.moves[last][word])
        return new

    def runs(self, words: list[bytes], least: int) -> Iterator[Run]:
        """The runs of at least ``least`` words that no neighbouring word makes longer, by their end."""
        moves, link, lengths = self.moves, self.link, self.length
        first = moves[0]
        state = length = 0
        for i, word in enumerate(words):
            if not state:
                state = first.get(word, 0)
                length = 1 if state else 0
                continue
            if word in moves[state]:
                state = moves[state][word]
                length += 1
                continue
            if length >= least:
                yield Run(i - length, i, state)
            while state > 0 and word not in moves[state]:
                state = link[state]
                length = lengths[state]
            state = moves[state].get(word, 0)
            length = length + 1 if state else 0
        if length >= least:
            yield Run(len(words) - length, len(words), state)


class Span(NamedTuple):
    label: str
    start: int
    end: int
    covered: float
    told: bool = True  # the text names this very licence and version


def _tells(words: list[bytes], name: list[bytes], version: list[bytes]) -> bool:
    """Whether ``name`` stands in ``words`` and the next version after it is ``version`` (if there is one to tell)."""
    for at in range(len(words) - len(name) + 1):
        if words[at : at + len(name)] == name:
            rest = words[at + len(name) :]
            if not version or version[0] in rest and rest[(i := rest.index(version[0])) : i + len(version)] == version:
                return True
    return False


class Scanner:
    """Templates and phrases in one automaton.  A phrase counts wherever all its words stand."""

    def __init__(self, phrases: dict[str, str], templates: tuple[tuple[str, ...], ...]) -> None:
        self.labels = [*phrases.values(), *(label for label, *_ in templates)]
        self.texts = [words_of(t) for t in [*phrases, *(text for _, text, *_ in templates)]]
        self.telling = [[] for _ in phrases] + [[words_of(t) for t in telling] for _, _, *telling in templates]
        self.phrases = len(phrases)
        self.least = min(map(len, self.texts), default=1)
        self.automaton = Automaton(self.texts)

    def scan(self, words: list[bytes]) -> tuple[list[Span], list[Span]]:
        """The places of phrases, by start, and the chained spans of templates."""
        places: set[Span] = set()
        chains: dict[int, list[int]] = {}  # template: start and end in the document, end in the template, words covered
        spans: list[Span] = []
        for run in self.automaton.runs(words, self.least):
            for i in range(self.phrases):
                phrase = self.texts[i]
                for at in range(run.start, run.end - len(phrase) + 1):
                    if words[at : at + len(phrase)] == phrase:
                        places.add(Span(self.labels[i], at, at + len(phrase), 1.0))
            length = run.end - run.start
            if length < LEAST_RUN:
                continue
            for number, end in sorted(self.automaton.ends[run.state]):
                if number < self.phrases:
                    continue
                chain = chains.get(number)
                if chain and run.start - chain[1] <= LARGEST_GAP and end > chain[2]:
                    chain[3] += min(length, end - chain[2], run.end - chain[1])
                    chain[1], chain[2] = run.end, end
                else:
                    if chain:
                        spans.append(self._span(number, chain, words))
                    chains[number] = [run.start, run.end, end, length]
        spans += [self._span(number, chain, words) for number, chain in chains.items()]
        return sorted(places, key=lambda s: (s.start, s.end)), sorted(spans, key=lambda s: (s.start, s.end, s.label))

    def _span(self, number: int, chain: list[int], words: list[bytes]) -> Span:
        covered = min(1.0, chain[3] / len(self.texts[number]))
        name, version = [*self.telling[number], [], []][:2]
        told = covered < COVERED or not name or _tells(words[chain[0] : chain[1] + LARGEST_GAP], name, version)
        return Span(self.labels[number], chain[0], chain[1], covered, told)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple[tuple[str, ...], ...] = TEMPLATES) -> DataFrame:
    """Licences named or quoted in every row of ``docs`` (doc_id, text).

    Returns doc_id; n_words; n_base, the places where a phrase stands, with
    first_word and last_word, their smallest and largest start (words from
    0, null without a place); base_labels of these places and labels, which
    adds the templates found to ``COVERED`` at least whose version the text names (both distinct, sorted
    and joined by commas); score, the largest share of a phrase or template
    that was found; and spans (label, start, end, covered).  A null text
    counts as empty.
    """
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label: string, start: long, end: long, covered: double>>"
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates)
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())]))
        for batch in batches:
            rows: list[tuple] = []
            for text in batch.column("text"):
                words = words_of(text.as_py() or "")
                base, spans = scanner.scan(words)
                starts = [s.start for s in base]
                named = {s.label for s in base}
                found = named | {s.label for s in spans if s.covered >= COVERED and s.told}
                score = max([0.0, *(s.covered for s in base), *(s.covered for s in spans)])
                first, last = (starts[0], starts[-1]) if starts else (None, None)
                rows.append((len(words), len(base), first, last, ",".join(sorted(named)), ",".join(sorted(found)), score, [dict(zip(Span._fields[:4], s, strict=False)) for s in base + spans]))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), kind]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)]
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
