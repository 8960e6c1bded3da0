"""Licence notices in texts, with how much of a template they match and where.

Templates are the full texts of common licences, the headers that they ask for
and short notices that name them.

Templates are winnowed: of every few neighbouring word triples the one with
the least hash becomes a fingerprint of an inverted index.  A text that shares
a run of four words with a template shares a fingerprint.  From such a hit the
text is compared with the template word by word in both directions, so that
small changes of wording neither hide a notice nor shift it.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from pkgutil import get_data
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.workers import send_library
from carelake.sources.tables import read_source

GRAM_WORDS = 3
WINNOW_WINDOW = 2
BAND = 6  # words that a notice may gain on either side of a hit; long templates allow more
COVERAGE = 0.8

# Notices by which works name their licence (SPDX identifier, wording).
NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    # Shared by all BSD licences; where more of one follows, its full text matches more words.
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
)

# The header that the GNU licences ask for in each file, by name and version of the licence.
GNU_GRANT = "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, {version}"
GNU_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    " You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
GNU_LICENSES = (
    ("GPL", "General Public License", ("2.0", "3.0")),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)
GNU_HEADERS = tuple(
    (f"{short}-{version}-{kind}", (GNU_GRANT + rest).format(name=name, version=wording.format(version.removesuffix(".0"))))
    for short, name, versions in GNU_LICENSES
    for version in versions
    for kind, wording in (("or-later", "either version {} of the License, or (at your option) any later version."), ("only", "version {} of the License."))
    for rest in ("", GNU_WARRANTY)
)
APACHE_HEADER = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."
    " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS,"
    " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    " See the License for the specific language governing permissions and limitations under the License."
)
MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    " If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
HEADERS = (*GNU_HEADERS, ("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MPL_HEADER))

# Licences whose full text lies in the folder "licenses".
FULL_TEXTS = (
    "AGPL-3.0-only", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only",
    "ISC", "LGPL-2.1-only", "LGPL-3.0-only", "MIT", "MPL-2.0", "Unlicense",
)


def full_text(name: str) -> str:
    """Text of a licence, also where this library is imported from an archive."""
    return get_data(__name__, f"licenses/{name}.txt").decode()


TEMPLATES = (*NOTICES, *HEADERS, *((name, full_text(name)) for name in FULL_TEXTS))
WORDS = re.compile(r"[^\W_]+")


class Notice(NamedTuple):
    """A matched template: words matched over words of the template, and the span in code points."""

    license: str
    coverage: float
    start: int
    end: int


def winnow(words: list[str]) -> dict[tuple[str, ...], int]:
    """Word triples chosen as fingerprints, with their place."""
    grams = [tuple(words[i : i + GRAM_WORDS]) for i in range(len(words) - GRAM_WORDS + 1)]
    rank = [xxhash.xxh64_intdigest(" ".join(g)) for g in grams]
    chosen = {}
    for i in range(max(len(grams) - WINNOW_WINDOW + 1, 1)):
        at = min(range(i, min(i + WINNOW_WINDOW, len(grams))), key=rank.__getitem__)
        chosen[grams[at]] = at
    return chosen


class Template(NamedTuple):
    """A wording by its length and, for each word, a bit at every place it stands, counted from either end."""

    license: str
    size: int
    forward: dict[str, int]
    backward: dict[str, int]


def reach(places: dict[str, int], skip: int, size: int, words: Iterable[str]) -> tuple[int, int]:
    """Longest common subsequence of ``size`` template words after ``skip`` and ``words``.

    Returns its length and how many leading ``words`` it needs.  A bit of
    ``open_`` is set where the subsequence gains no word, so one addition
    compares a word with the whole template.
    """
    every = open_ = (1 << size) - 1
    best = used = 0
    for at, word in enumerate(words, 1):
        if best == size:
            break
        same = open_ & (places.get(word, 0) >> skip)
        if same:
            open_ = ((open_ + same) | (open_ - same)) & every
            if size - open_.bit_count() > best:
                best, used = size - open_.bit_count(), at
    return best, used


@lru_cache(maxsize=4)
def _index(templates: tuple[tuple[str, str], ...]) -> tuple[list[Template], dict[tuple[str, ...], list[tuple[int, int]]]]:
    known = []
    index: dict[tuple[str, ...], list[tuple[int, int]]] = {}
    for number, (name, text) in enumerate(templates):
        words = words_of(text)
        forward: dict[str, int] = {}
        backward: dict[str, int] = {}
        for at, word in enumerate(words):
            forward[word] = forward.get(word, 0) | 1 << at
            backward[word] = backward.get(word, 0) | 1 << (len(words) - 1 - at)
        known.append(Template(name, len(words), forward, backward))
        for gram, at in winnow(words).items():
            index.setdefault(gram, []).append((number, at))
    return known, index


def words_of(text: str) -> list[str]:
    """Words of a text in lower case, each lowered by itself so that their number stays."""
    return " ".join(WORDS.findall(text)).lower().split(" ")


def _anchors(words: list[str], known: list[Template], index: dict[tuple[str, ...], list[tuple[int, int]]]) -> Iterator[tuple[int, int, int]]:
    """(template, place in the text, place in the template) of a shared fingerprint for every place a template may lie."""
    hits: dict[int, dict[int, list[tuple[int, int]]]] = {}
    for at, gram in enumerate(zip(*(words[k:] for k in range(GRAM_WORDS)))):
        for number, offset in index.get(gram, ()):
            hits.setdefault(number, {}).setdefault(at - offset, []).append((at, offset))
    for number, starts in hits.items():
        # Long templates share common phrases with any text: there hits count by the dozen, and near ones as one.
        size = known[number].size
        spread = max(size // 20, 1)
        near: dict[int, int] = {}
        for start, found in starts.items():
            near[start // spread] = near.get(start // spread, 0) + len(found)
        taken = set()
        for start, found in sorted(starts.items(), key=lambda s: -len(s[1])):
            group = start // spread
            if group not in taken and sum(near.get(group + k, 0) for k in (-1, 0, 1)) >= size // 40:
                taken.add(group)
                yield number, *found[0]


def find_notices(text: str, templates: tuple[tuple[str, str], ...] = TEMPLATES, coverage: float = COVERAGE) -> list[Notice]:
    """Notices of a text in order.

    Of overlapping ones that with the most words matched stays, where a
    template's missing words count against it; the others are looked for again
    in the words that it leaves.
    """
    known, index = _index(templates)
    words = words_of(text)

    def candidate(number: int, at: int, offset: int, low: int, high: int) -> None:
        """Queue the template's match around an anchor within words ``low`` to ``high``."""
        name, size, forward, backward = known[number]
        slack, after = max(BAND, size // 20), at + GRAM_WORDS
        if min(offset, at - low) + min(size - offset, high - at) < coverage * size:
            return
        left, back = reach(backward, size - offset, offset, reversed(words[max(low, at - offset - slack) : at]))
        right, ahead = reach(forward, offset + GRAM_WORDS, size - offset - GRAM_WORDS, words[after : min(high, at - offset + size + slack)])
        matches = left + GRAM_WORDS + right
        if matches >= coverage * size:
            heappush(queue, (size - 2 * matches, back + ahead, at - back, name, after + ahead, matches / size, number, at, offset))

    queue: list[tuple] = []
    for anchor in _anchors(words, known, index):
        candidate(*anchor, 0, len(words))
    kept: list[tuple[int, int, str, float]] = []
    while queue:
        _, _, first, name, end, share, number, at, offset = heappop(queue)
        after = bisect(kept, (at, len(words)))
        low = kept[after - 1][1] if after else 0
        high = kept[after][0] if after < len(kept) else len(words)
        if low <= first and end <= high:
            kept.insert(after, (first, end, name, share))
        elif low <= at and at + GRAM_WORDS <= high:
            candidate(number, at, offset, low, high)
    if not kept:
        return []
    places = [m.span() for m in WORDS.finditer(text)]
    return [Notice(name, share, places[first][0], places[end - 1][1]) for first, end, name, share in kept]


def license_notices(text: Column, templates: tuple[tuple[str, str], ...] = TEMPLATES, coverage: float = COVERAGE) -> Column:
    """:func:`find_notices` of a text column as an array of structs; null counts as empty."""
    send_library()

    @F.pandas_udf("array<struct<license string, coverage double, start int, end int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[n._asdict() for n in find_notices(t, templates, coverage)] for t in texts])

    return scan(F.coalesce(text, F.lit("")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice: doc_id, license, coverage, start and end (code points, end exclusive).

    Documents without a notice have no row; rows that repeat an id report their notices each.
    """
    notices = docs.select(F.col(id_col).alias("doc_id"), F.explode(license_notices(F.col(text_col))).alias("notice"))
    return notices.select("doc_id", "notice.*")


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, to keep texts whose terms allow training."""
    return scan_licenses(read_source(spark, data_dir, "documents"))
