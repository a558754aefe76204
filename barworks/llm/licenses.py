"""Find licence texts and notices in documents by templates with markup.

A template is the wording of a licence.  ``[words]`` may be left out, and
``{holder 1-12}`` stands for 1 to 12 words of any kind; all other wording is mandatory
and must be there word for word.  Each template is compiled into an automaton over
words.  Only places that open like a template are walked through its automaton.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.texts import add_text_columns
from barworks.llm.words import split_words, windows
from barworks.sources.tables import read_table

# Short names of licences, as label: phrase.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Notices and whole licences, as label: templates.
NOTICES = {
    "agpl-3": ["GNU Affero General Public License [as published by the Free Software Foundation], [either] version 3"],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at {address 1-12} Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "bsd-2-clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "[1.] Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "[2.] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
    ],
    "bsd-3-clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "[1.] Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "[2.] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. [3.] Neither the name of {holder 1-16} nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "cc-by": ["Creative Commons Attribution {version 0-3} [International] License"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike {version 0-3} [International] License", "licensed under CC BY-SA"],
    "gpl-2": ["GNU General Public License [as published by the Free Software Foundation]; [either] version 2"],
    "gpl-3": ["GNU General Public License [as published by the Free Software Foundation]; [either] version 3"],
    "isc": [
        "Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice [(including the next paragraph)] shall be "
        "included in all copies or substantial portions of the Software.",
    ],
}

OPENING_WORDS = 3  # that a place must share with a template before it is walked
_MARKUP = re.compile(r"(\[|\]|\{[^{}]*\})")
_REGION = re.compile(r"\{\s*\w+\s+(\d+)-(\d+)\s*\}")


def _words(text: str) -> list[bytes]:
    found = split_words([text.encode()])
    return [found.phrase(i, 1) for i in range(len(found.starts))]


class Automaton:
    """Accepts the word sequences that a template allows.

    State i is the place before the template's ith word; a replaceable region is a row
    of places that take any word.  ``skips`` leads over what may be left out.  Sets of states
    that come up are numbered, and their moves are kept for the next text.
    """

    def __init__(self, template: str):
        self.places: list[bytes | None] = []  # the word to take; None takes any
        self.skips: dict[int, set[int]] = defaultdict(set)
        opened = []
        for part in _MARKUP.split(template):
            if part == "[":
                opened.append(len(self.places))
            elif part == "]":
                if not opened:
                    raise ValueError(f"']' without '[' in template: {template[:60]}")
                self.skips[opened.pop()].add(len(self.places))
            elif part.startswith("{"):
                region = _REGION.fullmatch(part)
                if not region or int(region[1]) > int(region[2]):
                    raise ValueError(f"a replaceable region is written {{name least-most}}, not {part}")
                least, most = int(region[1]), int(region[2])
                end = len(self.places) + most
                for place in range(len(self.places) + least, end):
                    self.skips[place].add(end)
                self.places += [None] * most
            else:
                self.places += _words(part)
        if opened:
            raise ValueError(f"'[' without ']' in template: {template[:60]}")
        literal = next((i for i, w in enumerate(self.places) if w is None or i in self.skips), len(self.places))
        self.opening = self.places[:literal][:OPENING_WORDS]
        if len(self.opening) < OPENING_WORDS:
            raise ValueError(f"a template opens with {OPENING_WORDS} mandatory words: {template[:60]}")
        self.known = set(self.places)
        self.sets: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[bytes | None, int]] = []
        self._number(frozenset([0]))

    def _number(self, states: frozenset) -> int:
        """The number of a set of states, with those that skips lead to; -1 for none."""
        if not states:
            return -1
        reached, waiting = set(), list(states)
        while waiting:
            state = waiting.pop()
            if state not in reached:
                reached.add(state)
                waiting += self.skips.get(state, ())
        key = frozenset(reached)
        if key not in self.sets:
            self.sets[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        return self.sets[key]

    def accepted(self, words, first: int, last: int) -> int | None:
        """Where the longest accepted run of words that starts at word ``first`` ends, not beyond ``last``."""
        state, end, data = 0, None, words.data
        for i in range(first, last):
            word = data[words.starts[i] : words.ends[i]].tobytes()
            word = word if word in self.known else None
            after = self.moves[state].get(word)
            if after is None:
                fits = frozenset(p + 1 for p in self.states[state] if p < len(self.places) and self.places[p] in (None, word))
                after = self.moves[state][word] = self._number(fits)
            if after < 0:
                break
            state = after
            if len(self.places) in self.states[state]:
                end = i + 1
        return end


class Templates:
    """Automata of (name, template) pairs, by the hash of the words they open with."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.automata = [Automaton(template) for _, template in templates]
        openings = [windows(split_words([b" ".join(a.opening)]), OPENING_WORDS)[0][0] for a in self.automata]
        self.by_opening = defaultdict(list)
        for i, opening in enumerate(openings):
            self.by_opening[int(opening)].append(i)
        self.openings = np.array(sorted(self.by_opening), dtype=np.uint64)

    def search(self, texts: list[bytes]) -> list[list]:
        """Per text: number of words, the places (name, first word, end word), and the share of words inside any."""
        words = split_words(texts)
        hashes, at = windows(words, OPENING_WORDS)
        near = np.minimum(np.searchsorted(self.openings, hashes), len(self.openings) - 1)
        opened = self.openings[near] == hashes
        sizes, owner = np.diff(words.first), words.text_of_word()
        places: list[list] = [[] for _ in texts]
        depth = np.zeros(len(owner) + 1, dtype=np.int64)
        for i, opening in zip(at[opened].tolist(), hashes[opened].tolist()):
            text = owner[i]
            first, last = int(words.first[text]), int(words.first[text + 1])
            for a in self.by_opening[opening]:
                end = self.automata[a].accepted(words, i, last)
                if end is not None:
                    places[text].append({"name": self.names[a], "first": i - first, "end": end - first})
                    depth[i] += 1
                    depth[end] -= 1
        inside = np.concatenate(([0], np.cumsum(np.cumsum(depth[:-1]) > 0)))
        share = (inside[words.first[1:]] - inside[words.first[:-1]]) / np.maximum(sizes, 1)
        return [sizes, places, share]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """``docs`` with n_words, license_places and license_share.

    ``templates`` are (name, template) pairs.  ``license_places`` holds name, first and
    end for every place in the whole text where a template's wording occurs: all starts,
    each with its longest reading.  ``license_share`` is the share of words that lie in a
    place.  Null and empty texts have no words, no places and share 0.  Other columns
    are kept; those named like the new ones are replaced.
    """
    Templates(templates)  # an ill-formed template fails here

    def start():
        return Templates(templates).search

    return add_text_columns(
        docs, start, "n_words long, license_places array<struct<name: string, first: int, end: int>>, license_share double"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document.

    first_word, last_word, n_base and base_labels tell where the short names of
    licences stand; labels adds the notices and whole licences found.  score is the
    share of a document's words that belong to any of them.
    """
    phrases = [(f"phrase:{label}", phrase) for label, phrase in PHRASES.items()]
    notices = [(f"notice:{label}", template) for label, templates in NOTICES.items() for template in templates]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_licenses(docs, phrases + notices)
    base = F.filter("license_places", lambda p: p["name"].startswith("phrase:"))

    def labels(places):
        names = F.transform(places, lambda p: F.substring_index(p["name"], ":", -1))
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    starts = F.transform(base, lambda p: p["first"].cast("long"))
    return found.select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("license_places")).alias("labels"),
        F.col("license_share").alias("score"),
    )
