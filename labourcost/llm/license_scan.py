"""Finding licence wording in texts by templates with optional and replaceable parts.

In a template ``[[...]]`` encloses words that may be missing and ``{{n}}`` stands for
up to n words of any kind; all other words are mandatory.  Each template is compiled
into an automaton over words that accepts exactly the wordings it allows.  Letter
case and punctuation do not matter.

Templates begin with mandatory words.  A text is searched for these at the speed of
a substring search, and automata run only where they occur.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from labourcost.llm.words import map_texts

# Bytes of words in lower case; all others become spaces.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 0x7F else 0x20 for b in bytes(range(256)).lower())


class Template(NamedTuple):
    label: str
    wording: str


# Short statements that name a licence.
STATEMENTS = [
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
]

# Grants and longer names of well-known licences, with the parts that differ between their copies.
GRANTS = [
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files [[(the "Software")]], to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice
        [[(including the next paragraph)]] shall be included in all copies or substantial portions of the
        Software.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: [[1.]] Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution. [[[[3.]] Neither
        the name of {{12}} nor the names of [[its]] {{6}} contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.]]""",
    ),
    Template(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 [[(the "License")]]; you may not use {{4}} except in
        compliance with the License.""",
    ),
    Template("gpl", "GNU General Public License [[as published by the Free Software Foundation]] [[[[either]] version {{1}}]]"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("cc-by", "Creative Commons Attribution [[{{1}}.0]] [[International]] [[Public]] License"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
]


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other than ASCII characters, A-Z in lower case."""
    return text.translate(WORD_BYTES).split() if text else []


class Automaton:
    """Accepts the wordings of one template.

    State i stands before the i-th word of the full wording; ``words[i]`` is None where
    any word fits, and ``skips[i]`` are the states behind the parts that may be left out there.
    """

    def __init__(self, template: Template):
        self.words: list[bytes | None] = []
        self.skips: dict[int, list[int]] = {}
        begun: list[int] = []
        for piece in re.split(r"(\[\[|\]\]|\{\{\d+\}\})", template.wording):
            at = len(self.words)
            if piece == "[[":
                begun.append(at)
            elif piece == "]]":
                self.skips.setdefault(begun.pop(), []).append(at)
            elif piece.startswith("{{"):
                self.words += [None] * int(piece[2:-2])
                for state in range(at, len(self.words)):
                    self.skips.setdefault(state, []).append(len(self.words))
            else:
                self.words += plain_words(piece.encode())
        self.opening = self.words[: min(self.skips, default=len(self.words))]
        if not self.opening or begun:
            raise ValueError(f"a template begins with mandatory words and closes its brackets: {template.wording}")

    def _reached(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            further = [s for s in self.skips.get(waiting.pop(), ()) if s not in states]
            states.update(further)
            waiting += further
        return states

    def length(self, text: list[bytes], start: int) -> int:
        """Words of the longest wording that begins at ``start``; 0 for none."""
        end, longest = len(self.words), 0
        states = self._reached({0})
        for at in range(start, len(text)):
            states = self._reached({s + 1 for s in states if s < end and self.words[s] in (None, text[at])})
            if not states:
                break
            if end in states:
                longest = at + 1 - start
        return longest


def find_wordings(text: list[bytes], automata: list[Automaton]) -> Iterator[tuple[int, int, int]]:
    """(number of the automaton, first word, words) of every place where one accepts."""
    line = b" " + b" ".join(text) + b" "
    for number, automaton in enumerate(automata):
        opening = b" " + b" ".join(automaton.opening) + b" "
        seen = word = 0
        at = line.find(opening)
        while at >= 0:
            word += line.count(b" ", seen, at)
            seen = at
            if length := automaton.length(text, word):
                yield number, word, length
            at = line.find(opening, at + 1)


def scan_licenses(docs: DataFrame, templates: list[Template] = STATEMENTS + GRANTS) -> DataFrame:
    """Licence wording in every text of ``docs``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``covered_words`` that
    belong to any wording found, and four arrays of equal length with the place's template
    (``templates``, its number in the list from 0), its label (``labels``), its first word
    (``starts``, from 0) and its length in words (``lengths``), ordered by template.  A NULL or blank text has no words and
    no places; texts are searched whole, repeated rows each; other columns are ignored.
    """
    automata = [Automaton(t) for t in templates]

    def row(doc_id, text):
        found = plain_words(text)
        places = list(find_wordings(found, automata))
        covered = reach = 0
        for _, start, length in sorted(places, key=lambda place: place[1]):
            covered += max(0, start + length - max(start, reach))
            reach = max(reach, start + length)
        numbers, starts, lengths = ([place[i] for place in places] for i in range(3))
        yield doc_id, len(found), covered, numbers, [templates[n].label for n in numbers], starts, lengths

    schema = (
        "doc_id bigint, n_words bigint, covered_words bigint, templates array<bigint>, labels array<string>, "
        "starts array<bigint>, lengths array<bigint>"
    )
    return map_texts(docs, row, schema)
