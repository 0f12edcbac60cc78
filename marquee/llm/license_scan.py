"""Licence statements in texts, found with a generalised suffix automaton of licence templates.

The automaton holds every run of words of every template. Reading a text word
by word gives the matching statistics: the longest run ending here that any
template holds. Long maximal matches are chained in template order, and the
share of a template that a chain covers says how surely the text carries it.
The automaton is as large as the templates and goes to every task; texts are
streamed and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.words import slices, text_bytes

# Words of a text whose A-Z are lower-cased: digits, letters and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Wording of common licence notices, as their publishers ask for it to be stated.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
               "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met", "Licensed under the BSD License"],
    "gpl": ["This work is licensed under the GNU General Public License",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}


def words_of(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


@dataclass
class Automaton:
    """States are sets of runs that end at the same template places; state 0 is the empty run."""

    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[dict[int, list[int]]] = field(default_factory=lambda: [{}])

    def _state(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.step) - 1

    def _extend(self, last: int, word: int) -> int:
        """State of the run of ``last`` followed by ``word``."""
        known = self.step[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state({}, 0, self.length[last] + 1)
        p = last
        while new is not None and p >= 0 and word not in self.step[p]:
            self.step[p][word] = new
            p = self.link[p]
        if p < 0:
            return new
        target = self.step[p][word]
        if self.length[target] != self.length[p] + 1:
            # The shorter runs of the target end in more places: give them a state of their own.
            shorter = self._state(dict(self.step[target]), self.link[target], self.length[p] + 1)
            self.link[target] = shorter
            while p >= 0 and self.step[p].get(word) == target:
                self.step[p][word] = shorter
                p = self.link[p]
            target = shorter
        if new is None:
            return target
        self.link[new] = target
        return new

    def add(self, run: list[int]) -> None:
        """Add every run of words within ``run``."""
        last = 0
        for word in run:
            last = self._extend(last, word)

    def mark(self, runs: list[list[int]], least: int) -> None:
        """Note for every state of ``least`` words or more all places in each run where it ends; call it once all are added."""
        for number, run in enumerate(runs):
            state = 0
            for at, word in enumerate(run, 1):
                state = above = self.step[state][word]
                while self.length[above] >= least:
                    self.ends[above].setdefault(number, []).append(at)
                    above = self.link[above]

    def closing(self, runs: list[list[int]]) -> list[list[tuple[int, int]]]:
        """For every state, ``(number, length)`` of the whole runs that may end where it ends."""
        found: list[list[tuple[int, int]]] = [[] for _ in self.step]
        for number, run in enumerate(runs):
            state = 0
            for word in run:
                state = self.step[state][word]
            found[state].append((number, len(run)))
        for state in sorted(range(1, len(found)), key=self.length.__getitem__):
            found[state] = found[self.link[state]] + found[state]
        return found


@dataclass
class Scanner:
    """Templates and phrases in one automaton, with the words they use."""

    labels: list[str]
    sizes: list[int]
    phrases: int
    vocabulary: dict[bytes, int]
    automaton: Automaton
    closing: list[list[tuple[int, int]]]
    least: int
    cover: float

    @classmethod
    def of(cls, templates: Mapping[str, list[str]], phrases: Mapping[str, str], least: int, cover: float) -> Scanner:
        texts = [(label, phrase) for phrase, label in phrases.items()] + [(label, t) for label, ts in templates.items() for t in ts]
        vocabulary: dict[bytes, int] = {}
        runs = [[vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text.encode())] for _, text in texts]
        automaton = Automaton()
        for run in runs:
            automaton.add(run)
        automaton.mark(runs, max(1, least))
        return cls([label for label, _ in texts], [len(run) for run in runs], len(phrases), vocabulary, automaton,
                   automaton.closing(runs[:len(phrases)]), least, cover)

    def scan(self, text: bytes) -> dict:
        """Phrase places, labels and the best coverage for one whole text."""
        words = words_of(text)
        known = [self.vocabulary.get(w, 0) for w in words]
        step, link, length = self.automaton.step, self.automaton.link, self.automaton.length
        places: list[tuple[int, int]] = []
        matches: list[tuple[int, int, int]] = []
        state = size = 0
        for at, word in enumerate(known):
            if not word:
                if size >= self.least:
                    matches.append((at, size, state))
                state = size = 0
                continue
            if word not in step[state]:
                if size >= self.least:
                    matches.append((at, size, state))
                while state and word not in step[state]:
                    state = link[state]
                    size = length[state]
            state = step[state].get(word, 0)
            size = size + 1 if state else 0
            for phrase, words_in in self.closing[state]:
                if size >= words_in:
                    places.append((at + 1 - words_in, phrase))
        if size >= self.least:
            matches.append((len(known), size, state))
        covered = self._chains(matches)
        base = {self.labels[p] for _, p in places}
        found = base | {self.labels[t] for t, share in covered.items() if share >= self.cover}
        return {"n_words": len(words), "n_base": len(places), "first_word": min(places)[0] if places else None,
                "last_word": max(places)[0] if places else None, "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(found)),
                "score": 1.0 if base else max(covered.values(), default=0.0)}

    def _chains(self, matches: list[tuple[int, int, int]]) -> dict[int, float]:
        """Per template, the largest share of its words that a chain of matches covers in template order and close together.

        For each template word, ``chains`` keeps the best chain that ends there.
        A new match may go on from any of them, or begin its own; a stray match
        in between is just left out.
        """
        best: dict[int, float] = {}
        chains: dict[int, dict[int, tuple[int, int]]] = {}
        for stop, size, state in matches:
            for template, ends in self.automaton.ends[state].items():
                if template < self.phrases:
                    continue
                known, length = chains.setdefault(template, {}), self.sizes[template]
                new = {}
                for end in ends:
                    before = (covered + min(size, end - at) for at, (covered, seen) in known.items() if at < end and stop - size - seen <= length)
                    new[end] = max(before, default=0)
                    new[end] = max(new[end], size), stop
                    best[template] = max(best.get(template, 0.0), min(1.0, new[end][0] / length))
                for end, chain in new.items():
                    # An older chain that covers more is given up only once it is too far back.
                    if end not in known or chain[0] >= known[end][0] or stop - known[end][1] > length:
                        known[end] = chain
        return best


SCHEMA = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Mapping[str, list[str]] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, least: int = 3, cover: float = 0.8) -> DataFrame:
    """Licence labels of every whole text of ``docs``.

    Returns ``id_col``, ``n_words``, the number of phrase places ``n_base``
    with the word numbers of the first and last, ``base_labels`` (of phrases),
    ``labels`` (also of templates covered to ``cover`` by matches of at least
    ``least`` words) and ``score``, the best coverage. A null text has no words
    and no labels.
    """
    scanner = Scanner.of(templates, phrases, least, cover)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text_col):
                data, offsets = text_bytes(rows.column(text_col))
                data = data.tobytes()
                found = pa.RecordBatch.from_pylist([scanner.scan(data[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())], SCHEMA)
                yield pa.RecordBatch.from_arrays([rows.column(id_col), *found.columns], [id_col, *SCHEMA.names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, "
                                                          "base_labels string, labels string, score double")
