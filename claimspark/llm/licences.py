"""Licence notices in texts, found by patience alignment with known notices.

Words that occur once in both texts are anchors. The longest run of anchors
that stand in the same order in both is kept, and the gaps between them are
aligned in the same way; words next to an anchor that agree belong to it.
Coverage is the share of the notice's words that found a place. The words that
tell versions and variants of a licence apart must all have one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.session import ship_package

VERBS = ("licensed", "released", "distributed")
#: What texts call a licence, by its short name.
TITLES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Revised BSD License"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
}
#: Notices that the licences themselves propose, or the words with which their texts open.
OPENINGS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                  "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
               "this file except in compliance with the License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
}
GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library", "2"), "LGPL-2.1": ("Lesser", "2.1"),
       "LGPL-3.0": ("Lesser", "3"), "AGPL-3.0": ("Affero", "3")}
GNU_OPENING = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public "
               "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version")
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Whole licences, one file for each.
TEXTS = Path(__file__).with_name("licence_texts")
COVERAGE = 0.85
WORD = re.compile(r"(?:\bv(?=\d))?([^\W_]+)")
#: Words that tell the variants of a licence apart in its title or in a short notice, besides numbers.
VARIANT = frozenset("affero lesser library nc nd sa noncommercial noderivatives noderivs sharealike clause".split())
#: Words of the clauses by which whole texts differ.
CLAUSES = frozenset(("endorse", "advertising"))
SHORT_NOTICE = 60


def short_notices() -> dict[str, list[str]]:
    """Notices of a sentence or less for every known licence."""
    made: dict[str, list[str]] = {}
    for name, titles in TITLES.items():
        # A title of two words alone may speak of anything; with a verb it is a notice.
        made[name] = [f"{verb} under the {t}" for t in titles for verb in VERBS] + [t for t in titles if len(t.split()) > 2]
    for name, opening in OPENINGS.items():
        made[name].append(opening)
    for name, (kind, version) in GNU.items():
        titles = [f"GNU {kind} General Public License, version {version}", f"GNU {kind} General Public License {version}"]
        short = name.partition("-")[0]
        made[name] = [*titles, f"licensed under the {titles[0]}", GNU_OPENING.format(kind, version), f"GNU {short} version {version}",
                      *(f"{verb} under the {form}" for verb in VERBS for form in (f"{short} {version}", f"{short}v{version}"))]
    for short, kind in CREATIVE_COMMONS.items():
        for version in ("4.0", "3.0", "2.5", "2.0"):
            titles = [f"Creative Commons {k} {version}" for k in {kind, kind.replace("NoDerivatives", "NoDerivs")}]
            made[f"CC-{short}-{version}"] = [f"Licensed under CC {short} {version}", f"CC {short} {version}", *titles] + [
                form.format(t) for t in titles for form in ("{} International", "licensed under a {} International License",
                                                            "licensed under a {} Unported License", "licensed under a {} License")]
    return {name: [*texts, f"SPDX-License-Identifier: {name}"] for name, texts in made.items()}


NOTICES = short_notices()


def known_notices() -> dict[str, list[str]]:
    """The short notices and the whole texts of licences."""
    known = {name: list(texts) for name, texts in NOTICES.items()}
    for path in sorted(TEXTS.glob("*.txt")):
        known.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    return known


def longest_increasing(values: Sequence[int]) -> list[int]:
    """Places of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, v in enumerate(values):
        pile = bisect_left(tops, v)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [v], [i]
    out, at = [], ends[-1] if ends else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Places of words in ``a`` and ``b`` that correspond, increasing in both."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        kept = [anchors[i] for i in longest_increasing([j for _, j in anchors])]
        if kept:
            edges = [(a0 - 1, b0 - 1), *kept, (a1, b1)]
            found += kept
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(found)


class Notice:
    """A known notice: its words, which of them tell it from its variants, and those by which to look for it."""

    def __init__(self, name: str, words: list[str], shared: Mapping[str, int]) -> None:
        self.name, self.words, self.distinct = name, words, frozenset(words)
        # In a whole licence only the title names its version; numbers further on are those of sections.
        title = next((i + 1 for i, w in enumerate(words[:10]) if w[0].isdigit()), 0)
        self.title = len(words) if len(words) <= SHORT_NOTICE else title
        counts = Counter(words)
        # Longer notices have a key in every quarter, so that they are found when a part is missing or changed.
        parts = 4 if len(words) > SHORT_NOTICE else 1
        edges = [len(words) * i // parts for i in range(parts + 1)]
        self.keys = {words[i]: i for a, b in zip(edges, edges[1:], strict=False) for i in
                     [min(range(a, b), key=lambda i: (counts[words[i]], words[i][0].isdigit(), shared[words[i]], -len(words[i]), i))]}

    def tells(self, word: str, at: int) -> bool:
        """Whether a word at this place of the notice would make it another version or variant."""
        return word in CLAUSES or at < self.title and (word in VARIANT or word[0].isdigit() and word != "0")

    def fits(self, words: Sequence[str], pairs: Sequence[tuple[int, int]]) -> bool:
        """Whether all telling words of the notice have a place in the text, and no others stand between them."""
        found = {j for _, j in pairs}
        if any(self.tells(w, j) for j, w in enumerate(self.words) if j not in found):
            return False
        return not any(self.tells(words[k], j) for (i, j), (n, _) in zip(pairs, pairs[1:], strict=False) for k in range(i + 1, n))


class Notices:
    """Known notices, looked for by the words that fewest of them share."""

    def __init__(self, notices: Mapping[str, Sequence[str]]) -> None:
        split = dict.fromkeys((name, tuple(WORD.findall(text.lower()))) for name, texts in notices.items() for text in texts)
        shared = Counter(w for _, some in split for w in set(some))
        self.known = [Notice(name, list(some), shared) for name, some in split]
        self.keys = frozenset(k for n in self.known for k in n.keys)

    def find(self, text: str | None, coverage: float) -> list[tuple[str, float, int, int]]:
        """Licence, coverage, and first and last character of each notice in the text, best first where they overlap."""
        text = text or ""
        low = text.lower()
        if len(low) != len(text):  # a few capitals have longer small forms, which would shift all places
            low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        present = set(WORD.findall(low))
        if self.keys.isdisjoint(present):
            return []
        # Each word that the text lacks is at least one without a place.
        likely = [n for n in self.known if len(n.distinct - present) <= (1 - coverage) * len(n.words) + 1e-9]
        if not likely:
            return []
        spans = [m.span(1) for m in WORD.finditer(low)]
        words = [low[s:e] for s, e in spans]
        places: dict[str, list[int]] = {key: [] for n in likely for key in n.keys}
        for i, w in enumerate(words):
            if w in places:
                places[w].append(i)
        hits = []
        for notice in likely:
            size, seen = len(notice.words), set()
            slack = 2 + size // 5
            for key, at in notice.keys.items():
                for place in places[key]:
                    if any(a <= place <= b for a, b in seen):
                        continue
                    start = max(0, place - at - slack)
                    window = words[start:max(0, place - at + size + slack)]
                    pairs = align(window, notice.words)
                    if len(pairs) < coverage * size or not notice.fits(window, pairs):
                        continue
                    first, last = start + pairs[0][0], start + pairs[-1][0]
                    # "2" followed by ".1" is another version.
                    if pairs[-1][1] < notice.title and re.match(r"\.\d*[1-9]", low[spans[last][1]:spans[last][1] + 9]) and words[last][0].isdigit():
                        continue
                    if size > SHORT_NOTICE:
                        seen.add((first, last))
                    hits.append((2 * len(pairs) - size, len(pairs) / size, notice.name, first, last))
        kept: list[tuple] = []
        for _, share, name, first, last in sorted(hits, key=lambda h: (-h[0], -h[1], h[3], h[2])):
            if all(last < a or first > b for *_, a, b in kept):
                kept.append((name, share, first, last))
        return [(name, share, spans[a][0], spans[b][1]) for name, share, a, b in sorted(kept, key=lambda k: k[2])]


def find_notices(docs: DataFrame, notices: Mapping[str, Sequence[str]] | None = None, coverage: float = COVERAGE,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, licence, coverage, start, end)``: every notice in every whole text, as a range of characters.

    A text without a notice, a null or an empty one has no row. Where
    notices overlap, the one with most words found counts. A repeated notice
    has a row for each place.
    """
    ship_package(docs.sparkSession)
    known = Notices(notices or known_notices())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *hit) for doc, t in zip(batch["id"], batch["text"], strict=True) for hit in known.find(t, coverage)]
            yield pd.DataFrame(rows, columns=["doc_id", "licence", "coverage", "start", "end"])

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")) \
        .mapInPandas(search, 'doc_id long, licence string, coverage double, start long, `end` long')
