"""Licence wording found by templates with optional and replaceable regions.

A template is a sequence of words. ``[words]`` may be absent, and ``{n}``
stands for up to ``n`` words of any kind, such as a holder's name. All other
words must be in the text exactly, one after the other. The templates are
compiled into one automaton over words, whose state sets are worked out when a
text first needs them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tracetick.llm.texts import map_texts

#: Phrases that name a licence or a claim by themselves.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: Notices and opening clauses of common licences.
NOTICES = [
    ("agpl-3.0", "gnu affero general public license [as published by the free software foundation] [either] [version 3]"),
    ("apache-2.0", "licensed under the apache license [version] 2 0 [the license]"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("copyright", "copyright [c] {8} all rights reserved"),
    ("gpl-3.0", "licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 3 [of the license]"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license [as published by the free software foundation] [either] [version {1}]"),
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files [the software] to deal in the software without restriction"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
]

MATCHES = "n_words long, matches array<struct<label:string, start:long, n_words:long>>"

#: Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z;
#: in UTF-8 every byte of a non-ASCII character is at least 0x80.
_TO_WORDS = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in bytes(range(256)).lower())


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class TemplateAutomaton:
    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._on_word: list[dict[bytes, int]] = []
        self._on_any: list[int | None] = []
        self._free: list[list[int]] = []  # moves that read nothing
        self._label: dict[int, str] = {}
        starts = []
        for label, template in templates:
            starts.append(self._state())
            self._label[self._compile(template, starts[-1])] = label
        self._known = {w for moves in self._on_word for w in moves}
        self._sets: dict[frozenset[int], int] = {}
        self._members: list[frozenset[int]] = []
        self._labels: list[tuple[str, ...]] = []
        self._next: dict[tuple[int, bytes | None], int] = {}
        self.start = self._numbered(starts)
        self.first_words = {w for s in self._members[self.start] for w in self._on_word[s]}

    def _state(self) -> int:
        self._on_word.append({})
        self._on_any.append(None)
        self._free.append([])
        return len(self._free) - 1

    def _compile(self, template: str, at: int) -> int:
        opened = []
        for part in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template):
            if part == "[":
                opened.append(at)
            elif part == "]":
                end = self._state()
                self._free[at].append(end)
                self._free[opened.pop()].append(end)
                at = end
            elif part[0] == "{":
                end, steps = self._state(), int(part[1:-1])
                for _ in range(steps):
                    self._free[at].append(end)
                    self._on_any[at] = after = self._state()
                    at = after
                self._free[at].append(end)
                at = end
            else:
                after = self._state()
                self._on_word[at][part.encode()] = after
                at = after
        return at

    def _numbered(self, states) -> int:
        reached, todo = set(), list(states)
        while todo:
            if (s := todo.pop()) not in reached:
                reached.add(s)
                todo += self._free[s]
        key = frozenset(reached)
        if key not in self._sets:
            self._sets[key] = len(self._members)
            self._members.append(key)
            self._labels.append(tuple(sorted({self._label[s] for s in key if s in self._label})))
        return self._sets[key]

    def _step(self, state: int, word: bytes) -> int:
        key = (state, word if word in self._known else None)
        if key not in self._next:
            ends = [self._on_word[s].get(word) for s in self._members[state]]
            ends += [self._on_any[s] for s in self._members[state]]
            self._next[key] = self._numbered(e for e in ends if e is not None)
        return self._next[key]

    def matches(self, words: list[bytes]) -> list[tuple[str, int, int]]:
        """``(label, start, length)`` of each label's longest match at each start."""
        found = []
        for start in [i for i, w in enumerate(words) if w in self.first_words]:
            state, longest, at = self.start, {}, start
            while at < len(words) and self._members[state]:
                state = self._step(state, words[at])
                at += 1
                for label in self._labels[state]:
                    longest[label] = at - start
            found += [(label, start, n) for label, n in sorted(longest.items())]
        return found


def license_matches(docs: DataFrame, templates: Sequence[tuple[str, str]] = (*PHRASES, *NOTICES)) -> DataFrame:
    """``doc_id, n_words, matches`` of every whole text; matches in order of their start.

    Words are counted from 0. A NULL or empty text has no words and an empty
    list. Repeated rows give repeated results.
    """
    templates = list(templates)

    def make() -> Callable[[str], tuple]:
        automaton = TemplateAutomaton(templates)

        def scan(text: str) -> tuple:
            words = words_of(text)
            found = automaton.matches(words)
            return len(words), [{"label": a, "start": s, "n_words": n} for a, s, n in found]

        return scan

    return map_texts(docs, MATCHES, make, keep=["doc_id"])
