"""License scan: licence wording found by templates with optional and replaceable regions.

A template is plain wording with marks: ``<<optional>>...<<end>>`` wraps words that may be
missing, and ``<<any:N>>`` stands for up to N words of any kind, such as a holder's name.
Each template is compiled into an automaton over word hashes. A text carries the template's
label if some run of its words spells the mandatory wording exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from velotrace.llm.arrow import schema_of, with_columns
from velotrace.llm.hashing import ALNUM, word_hashes


@dataclass(frozen=True)
class Template:
    """``base`` templates are plain phrases whose every place in a text is counted."""

    label: str
    wording: str
    base: bool = False


PHRASES = (
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
)

NOTICES = (
    Template("notice:apache", "licensed under <<optional>>the terms of<<end>> the apache license "
                              "<<optional>>version<<end>> 2 0"),
    Template("notice:mit", "<<optional>>released<<end>> <<optional>>licensed<<end>> under the "
                           "<<optional>>terms of the<<end>> mit license"),
    Template("notice:gpl", "licensed under the <<optional>>terms of the<<end>> gnu <<optional>>lesser<<end>> "
                           "<<optional>>affero<<end>> general public license <<optional>>version<<end>> <<any:1>>"),
    Template("notice:cc", "licensed under <<optional>>a<<end>> <<optional>>the<<end>> cc by <<optional>>nc<<end>> "
                          "<<optional>>nd<<end>> <<optional>>sa<<end>> 4 0"),
    Template("notice:cc", "creative commons attribution <<any:3>> 4 0 international <<optional>>public<<end>> license"),
    Template("notice:copyright", "copyright <<optional>>c<<end>> <<any:8>> all rights reserved"),
    Template("text:mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                         "<<any:3>> and associated documentation files"),
    Template("text:bsd", "redistribution and use in source and binary forms with or without modification are "
                         "permitted provided that the following conditions are met"),
)

_MARK = re.compile(r"<<optional>>|<<end>>|<<any:(\d+)>>|[^\s<]+")

FOUND = schema_of("n_words long, n_base long, first_word long, last_word long, base_labels string, "
                           "labels string, score double")


class Automaton:
    """All templates as one automaton: sets of states step from word to word."""

    def __init__(self, templates: tuple[Template, ...]) -> None:
        self.templates = templates
        self.mandatory = [0] * len(templates)
        words: list[str] = []
        self._steps: list[tuple[int, int, int]] = []  # state, word number or -1 for any, next state
        self._skips: dict[int, set[int]] = {}
        self._accepts: dict[int, int] = {}
        state = 0
        entries = []
        for number, template in enumerate(templates):
            entries.append(state)
            opened = None
            for mark in _MARK.finditer(template.wording):
                if mark[0] == "<<optional>>":
                    opened = state
                elif mark[0] == "<<end>>":
                    self._skips.setdefault(opened, set()).add(state)
                    opened = None
                elif mark[1]:
                    last = state + int(mark[1])
                    for i in range(state, last):
                        self._steps.append((i, -1, i + 1))
                        self._skips.setdefault(i, set()).add(last)
                    state = last
                else:
                    words.append(mark[0])
                    self._steps.append((state, len(words) - 1, state + 1))
                    self.mandatory[number] += opened is None
                    state += 1
            self._accepts[state] = number
            state += 1
        hashes = word_hashes(pa.array(words), ALNUM)[0].tolist()
        self._next: dict[int, list[tuple[int | None, int]]] = {}
        for a, word, b in self._steps:
            self._next.setdefault(a, []).append((None if word < 0 else hashes[word], b))
        self._start = self._reach(entries)
        firsts = {w for s in self._start for w, _ in self._next.get(s, ())}
        if None in firsts:
            raise ValueError("a template must begin with a mandatory or optional word")
        self.first_words = np.array(sorted(firsts), np.uint64)
        self._moves: dict[tuple[frozenset[int], int], frozenset[int]] = {}

    def _reach(self, states: list[int]) -> frozenset[int]:
        """The states and all that optional regions lead to without a word."""
        seen, todo = set(), list(states)
        while todo:
            if (s := todo.pop()) not in seen:
                seen.add(s)
                todo += self._skips.get(s, ())
        return frozenset(seen)

    def accepted(self, words: np.ndarray, at: int) -> set[int]:
        """Numbers of the templates whose wording stands at word ``at``."""
        states, found = self._start, set()
        while states:
            found.update(self._accepts[s] for s in states if s in self._accepts)
            if at == len(words):
                break
            word = int(words[at])
            key = (states, word)
            if key not in self._moves:
                if len(self._moves) > 100_000:
                    self._moves.clear()
                self._moves[key] = self._reach([b for s in states for w, b in self._next.get(s, ()) if w in (None, word)])
            states, at = self._moves[key], at + 1
        return found


def _describe(automaton: Automaton, words: np.ndarray) -> tuple:
    places, base, every, strength = [], set(), set(), 0
    for at in np.flatnonzero(np.isin(words, automaton.first_words)).tolist():
        for number in automaton.accepted(words, at):
            template = automaton.templates[number]
            every.add(template.label)
            strength = max(strength, automaton.mandatory[number])
            if template.base:
                base.add(template.label)
                places.append(at)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(every)), strength / (strength + 2))


def scan_licenses(docs: DataFrame, text: str = "text", templates: tuple[Template, ...] = PHRASES + NOTICES,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document with the licence templates that its whole text holds.

    Adds to the ``keep`` columns: ``n_words``; ``n_base``, the number of places of base
    phrases; ``first_word`` and ``last_word``, the word numbers where the first and last of
    them start; ``base_labels`` and ``labels``, distinct, sorted and joined by commas; and
    ``score``, m / (m + 2) for the accepted template with the most mandatory words m, else 0.

    A null text counts as empty: no words, no labels, score 0. Repeated rows each give their
    own row. Clashing extra columns are left out unless named in ``keep``.
    """
    picked = docs.select(*keep, docs[text].alias("_text"))
    schema = StructType(picked.schema.fields[:-1] + FOUND.fields)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(templates)
        for batch in batches:
            words, at = word_hashes(batch.column(batch.num_columns - 1), ALNUM)
            rows = [_describe(automaton, words[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield with_columns(batch.select(keep), FOUND, rows)

    return picked.mapInArrow(scan, schema)
