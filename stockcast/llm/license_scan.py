"""Finds license notices in texts by patience alignment with known notices.

Words that occur once in both the text and the notice are anchors. Their longest run in the same order is
kept, and the gaps between anchors are aligned in the same way. Coverage is the share of the notice's words
that found their place, so a notice is still found with words changed, added or left out.

A notice that is covered well enough has at least one of any set of words that makes up more than the part that
may be missing. Only places around the rarest such set in the text are searched, which keeps long texts cheap.
A notice may stand there several times, which leaves no word unique, so the tightest parts that could hold enough
of it are found first and aligned one by one; alignment decides. Words spread over more than four times a notice's
length are not that notice. Null and empty texts have no notices, repeated rows have equal ones, and an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from math import ceil

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_COVERAGE = 0.8
WORD = re.compile(r"\w+")

#: Notices by the id of their license; what follows a # tells several notices of one license apart.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-2.0#name": "Mozilla Public License Version 2.0",
    "Apache-2.0#title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "Apache-2.0#header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "MIT#text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission."
    ),
    "BSD-2-Clause#name": "BSD 2-Clause License",
    "BSD-3-Clause#name": "BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0 Universal",
    "MIT#name": "MIT License",
    "MIT#short": "is MIT licensed",
    "ISC#name": "ISC License",
}
for _id, _name, _versions in (
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
):
    for _version in _versions:
        _license = f"{_id}-{_version if '.' in _version else _version + '.0'}"
        # The first is also how the license's own text begins.
        NOTICES[f"{_license}#name"] = f"GNU {_name} Version {_version}"
        NOTICES[f"{_license}#v"] = f"GNU {_name} v{_version}"
        NOTICES[f"{_license}#header"] = (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {_name} as published by the Free Software Foundation, either version {_version} of the License, or "
            "(at your option) any later version."
        )
for _id, _name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("3.0", "4.0"):
        NOTICES.setdefault(f"CC-{_id}-{_version}", f"Licensed under CC {_id} {_version}")
        NOTICES[f"CC-{_id}-{_version}#name"] = f"Creative Commons {_name} {_version}"
for _license in sorted({name.partition("#")[0] for name in NOTICES}):
    NOTICES[f"{_license}#tag"] = f"SPDX-License-Identifier: {_license}"

#: Words that tell licenses of similar wording apart, besides those of the license's id.
TELLING = set(
    "general lesser affero mozilla apache endorse attribution sharealike noncommercial noderivatives".split()
)


def split_words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _longest_rising(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    tails, last, before = [], [], []
    for i, place in enumerate(places):
        k = bisect_left(tails, place)
        tails[k:k + 1], last[k:k + 1] = [place], [i]
        before.append(last[k - 1] if k else -1)
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(notice: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Places (in the notice, in the text) of words that match, in order.

    Equal words at both ends of a gap match first, then the longest rising run of unique words splits the rest.
    """
    found, gaps = [], [(0, len(notice), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and notice[a] == text[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and notice[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        ours, theirs = Counter(notice[a:b]), Counter(text[c:d])
        where = {word: i for i, word in enumerate(text[c:d], c) if theirs[word] == 1}
        anchors = [(i, where[w]) for i, w in enumerate(notice[a:b], a) if ours[w] == 1 and w in where]
        anchors = [anchors[k] for k in _longest_rising([j for _, j in anchors])]
        if anchors:
            found += anchors
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if i + 1 < k and j + 1 < m]
    return sorted(found)


def count_held(notice: list[str], text: Iterable[str]) -> Iterator[int]:
    """After each word of the text, how many words of the notice it holds in order so far."""
    places = Counter()
    for i, word in enumerate(notice):
        places[word] += 1 << i
    every = free = (1 << len(notice)) - 1  # bit-parallel longest common subsequence: each zero is a word held
    for word in text:
        hit = free & places[word]
        free = (free + hit | free - hit) & every
        yield len(notice) - free.bit_count()


def find_copies(
    notice: list[str], words: list[str], start: int, end: int, least: int, telling: set[str]
) -> Iterator[tuple[int, int]]:
    """Parts of words[start:end], from left to right, with all ``telling`` and ``least`` or more words of the notice."""
    def fullest(notice: list[str], text: list[str]) -> int:
        held = list(count_held(notice, text))
        return held.index(max(held)) + 1

    longest, beyond = 4 * len(notice), 2 * (len(notice) - least)
    while last := next((j for j, n in enumerate(count_held(notice, islice(words, start, end)), start + 1) if n >= least), 0):
        back = count_held(notice[::-1], reversed(words[start:last]))
        first = next(last - k for k, n in enumerate(back, 1) if n >= least)
        if last - first > longest:
            start = last + 1 - longest
            continue
        # The words that may be missing can still follow or precede.
        tight = first
        last = first + fullest(notice, words[first:min(end, last + beyond)])
        first = last - fullest(notice[::-1], words[max(start, first - beyond):last][::-1])
        if telling.issubset(words[first:last]):
            yield first, last
            start = last
        else:
            start = tight + 1


def telling_words(name: str, notice: list[str]) -> set[str]:
    """The words a text must have for the notice to be this license's and not a similar one's."""
    own = set(split_words(name.partition("#")[0])) - {"0"}  # version 2 is 2.0
    return set(notice) & (own | {f"v{word}" for word in own} | TELLING)


class Scanner:
    """Looks for notices, each with its telling words. Of two at one place, the one that explains more words stays."""

    def __init__(self, notices: dict[str, str], min_coverage: float):
        self.notices = {name: split_words(notice) for name, notice in notices.items()}
        self.telling = {name: telling_words(name, notice) for name, notice in self.notices.items()}
        self.least = min_coverage

    def _spare(self, size: int) -> int:
        """How many of so many words may be missing; the tolerance is for shares that floats cannot hold."""
        return size - ceil(self.least * size - 1e-9)

    def _stretches(self, notice: list[str], words: list[str], counts: Counter) -> list[tuple[int, int]]:
        """Parts of the text that can hold the notice; neighbours that overlap are one."""
        uses, spare = Counter(notice), self._spare(len(notice))
        if sum(n for word, n in uses.items() if word not in counts) > spare:
            return []
        needed, held = set(), 0
        for word in sorted(uses, key=lambda w: (counts[w], w)):
            needed.add(word)
            held += uses[word]
            if held > spare:
                break
        reach, parts = 2 * len(notice), []
        for i in (i for i, word in enumerate(words) if word in needed):
            if parts and i - reach <= parts[-1][1]:
                parts[-1] = (parts[-1][0], i + reach)
            else:
                parts.append((max(0, i - reach), i + reach))
        return parts

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Notices (id, coverage, first word, word after the last) by place."""
        words = split_words(text)
        counts, found = Counter(words), []
        for name, notice in self.notices.items():
            if not self.telling[name] <= counts.keys():
                continue
            least = len(notice) - self._spare(len(notice))
            for stretch in self._stretches(notice, words, counts):
                for start, end in find_copies(notice, words, *stretch, least, self.telling[name]):
                    pairs = align(notice, words[start:end])
                    if len(pairs) >= least and self.telling[name] <= {notice[i] for i, _ in pairs}:
                        found.append((name, len(pairs) / len(notice), [start + j for _, j in pairs]))
        return sorted(
            ((name.partition("#")[0], share, at[0], at[-1] + 1) for name, share, at in self._largest(found, words)),
            key=lambda f: (f[2], f[0]),
        )

    def _largest(self, found: list[tuple[str, float, list[int]]], words: list[str]) -> list[tuple[str, float, list[int]]]:
        """Without the notices whose words, the telling ones among them, belong to a larger one as well."""
        kept, holders = [], defaultdict(list)
        for name, share, at in sorted(found, key=lambda f: (-len(f[2]), -f[1], f[0], f[2])):
            for k in {k for j in at for k in holders[j]}:
                alone = set(at).difference(kept[k][2])
                if len(alone) <= self._spare(len(at)) and not self.telling[name] & {words[j] for j in alone}:
                    break
            else:
                for j in at:
                    holders[j].append(len(kept))
                kept.append((name, share, at))
        return kept


def find_notices(text: Column, notices: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE) -> Column:
    """An array of the notices in each text: license, coverage and the words from ``first`` to before ``end``."""
    @F.pandas_udf("array<struct<license:string,coverage:double,first:int,end:int>>")
    def of(texts: pd.Series) -> pd.Series:
        scanner = Scanner(notices or NOTICES, min_coverage)
        return pd.Series([[dict(zip(("license", "coverage", "first", "end"), f)) for f in scanner.scan(t)] for t in texts], dtype=object)

    return of(F.coalesce(text, F.lit("")))
