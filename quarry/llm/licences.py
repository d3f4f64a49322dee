"""Finding licence notices by word alignment and conditional compression.

The words around each "licence", "hereby" or "redistribution" are aligned with every known
notice, across line breaks: nearly all of the notice must be there in order, none of its names
and versions may be missing, and no word between may name another licence.  Where several notices fit the same words, conditional
compression decides: the words are compressed alone and with each notice as a raw Zstandard
dictionary, and the notice that saves most bytes is the closest.

Defined results: null counts as an empty text; a text without notices gives no row; each
notice found gives one row, so repeated rows repeat theirs; notices don't overlap.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import map_batches, strings

_GRANT = "This {} is free software: you can redistribute it and/or modify it under the terms of the "
_PUBLISHED = "as published by the Free Software Foundation"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:")
_BSD_2 = (f"{_BSD} Redistributions of source code must retain the above copyright notice, this list of "
          "conditions and the following disclaimer. Redistributions in binary form must reproduce the "
          "above copyright notice, this list of conditions and the following disclaimer in the "
          "documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display "
                    "the following acknowledgement: This product includes software developed by the")
_BSD_ENDORSEMENT = [
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission.",
    "The name of the author may not be used to endorse or promote products derived from this software "
    "without specific prior written permission.",
]
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted")


def _gnu(name: str, version: str, work: str = "program") -> list[str]:
    """The notices of a GNU licence, for one version or for later ones too."""
    licence = f"GNU {name} Public License"
    grant = _GRANT.format(work)
    return [f"This work is licensed under the {licence}, version {version}.",
            f"{grant}{licence} {_PUBLISHED}, either version {version} of the License, or (at your "
            "option) any later version.",
            f"{grant}{licence} {_PUBLISHED}, version {version} of the License.",
            f"{grant}{licence} version {version} {_PUBLISHED}."]


def _creative_commons(short: str, long: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.",
            f"This work is licensed under a Creative Commons {long} 4.0 International License."]


# Wordings of common licence notices, by SPDX identifier.  "BSD" stands for the opening
# sentence alone, which all BSD licences share.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            f"{_MIT}, subject to the following conditions:"],
    "MIT-0": [f"{_MIT}."],
    "ISC": ["Licensed under the ISC License.",
            f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [f"{_ISC}."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": _gnu("General", "2"),
    "GPL-3.0": _gnu("General", "3"),
    "LGPL-2.0": _gnu("Library General", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "BSD": [_BSD],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD_2],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     *[f"{_BSD_2} {clause}" for clause in _BSD_ENDORSEMENT]],
    "BSD-4-Clause": [f"{_BSD_2} {_BSD_ADVERTISING} {clause}" for clause in _BSD_ENDORSEMENT],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
_CUE = re.compile("licen|hereby|redistribution", re.IGNORECASE)
# "GNU Lesser" and the like are one word, as "library" alone names no licence.
_WORD = re.compile(r"gnu\W+\w+|\w+(?:[.+-]+\w+)*", re.IGNORECASE)
# Words that name a licence: a notice may neither lack its own nor hold those of others.
NAMES = frozenset("""mit isc apache bsd mozilla creative commons cc lesser affero clear attribution
noncommercial sharealike noderivatives noderivs""".split())
MAX_MISSING = 0.1  # share of a notice's words that may be missing
PIECE = 4096  # words aligned at a time
LEVEL = 3
_NEVER = 1_000_000  # cost of leaving out a word that must be there


def _folded(word: str) -> str:
    word = word.lower()
    return re.sub(r"\W+", " ", word) if word.startswith("gnu") else word


def _words(text: str) -> list[str]:
    return [_folded(w) for w in _WORD.findall(text)]


def _is_name(word: str) -> bool:
    return word in NAMES or word.startswith("gnu ")


class Notice:
    """One wording of a licence notice, as words and as a compression dictionary."""

    def __init__(self, licence: str, text: str, numbers: dict[str, int]):
        self.licence, self.words = licence, _words(text)
        self.numbers = [numbers.setdefault(w, len(numbers) + 1) for w in self.words]
        self.may_miss = int(MAX_MISSING * len(self.words))
        self.may_add = int(MAX_MISSING * len(self.words) + 1)
        self.costs = [_NEVER if not self.may_miss or _is_name(w) or any(c.isdigit() for c in w) else 1
                      for w in self.words]
        self.needed = {n for n, c in zip(self.numbers, self.costs) if c == _NEVER}
        raw = zstandard.ZstdCompressionDict(" ".join(self.words).encode(),
                                            dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=raw)

    def find(self, spoken: np.ndarray) -> list[tuple[int, int, list[str], list[int]]]:
        """Start, end, missing words and places of extra words wherever the notice fits."""
        present = set(spoken.tolist())
        if not self.needed <= present or len(set(self.numbers) - present) > self.may_miss:
            return []
        # cost[i, j]: fewest words missing or extra when the first i words end at place j
        place = np.arange(len(spoken) + 1)
        cost = np.zeros((len(self.words) + 1, len(place)), np.int64)
        for i, (number, missing) in enumerate(zip(self.numbers, self.costs)):
            row = cost[i] + missing
            row[1:] = np.where(spoken == number, np.minimum(row[1:], cost[i, :-1]), row[1:])
            cost[i + 1] = np.minimum.accumulate(row - place) + place
        fits = np.flatnonzero(cost[-1] <= self.may_miss + self.may_add)
        found = []
        for ends in np.split(fits, np.flatnonzero(np.diff(fits) > 1) + 1):
            if len(ends):
                end = int(ends[cost[-1, ends].argmin()])
                start, missing, extra = self._differences(cost, spoken, end)
                if len(missing) <= self.may_miss and len(extra) <= self.may_add:
                    found.append((start, end, missing, extra))
        return found

    def _differences(self, cost: np.ndarray, spoken: np.ndarray, j: int) -> tuple[int, list[str], list[int]]:
        i, missing, extra = len(self.words), [], []
        while i:
            if j and spoken[j - 1] == self.numbers[i - 1] and cost[i, j] == cost[i - 1, j - 1]:
                i, j = i - 1, j - 1
            elif cost[i, j] == cost[i - 1, j] + self.costs[i - 1]:
                i -= 1
                missing.append(self.words[i])
            else:
                j -= 1
                extra.append(j)
        return j, missing[::-1], extra[::-1]


class Scanner:
    """Finds the known notices in texts."""

    def __init__(self, notices: dict[str, list[str]]):
        self._plain = zstandard.ZstdCompressor(level=LEVEL)
        self._numbers: dict[str, int] = {}
        self._notices = [Notice(licence, text, self._numbers)
                         for licence, texts in notices.items() for text in texts]
        self._reach = max(len(n.words) + n.may_add for n in self._notices)

    def scan(self, text: str) -> list[dict]:
        """The notices in ``text``, in order."""
        cues = [m.start() for m in _CUE.finditer(text)]
        if not cues:
            return []
        places = np.array([m.span() for m in _WORD.finditer(text)], np.int64)
        spoken = np.fromiter((self._numbers.get(_folded(text[a:b]), 0) for a, b in places.tolist()),
                             np.int64, len(places))
        fitting = []
        for first, last in self._pieces(places[:, 0].tolist(), cues):
            for notice in self._notices:
                for start, end, missing, extra in notice.find(spoken[first:last]):
                    start, end = start + first, end + first
                    words = [_folded(text[a:b]) for a, b in places[start:end].tolist()]
                    if any(_is_name(words[j + first - start]) for j in extra):
                        continue
                    block = " ".join(words).encode("utf-8", "replace")
                    alone, given = (len(c.compress(block)) for c in (self._plain, notice.compressor))
                    fitting.append((given - alone, len(missing) + len(extra), start, end, {
                        "licence": notice.licence, "start": int(places[start, 0]),
                        "end": int(places[end - 1, 1]), "saved": 1 - given / alone, "missing": missing,
                        "extra": [words[j + first - start] for j in extra]}))
        found, taken = [], np.zeros(len(places), bool)
        for _, _, start, end, notice in sorted(fitting, key=lambda f: f[:4]):
            if not taken[start:end].any():
                taken[start:end] = True
                found.append(notice)
        return sorted(found, key=lambda n: n["start"])

    def _pieces(self, starts: list[int], cues: list[int]) -> list[tuple[int, int]]:
        """Ranges of words that hold every notice around a cue as a whole."""
        near: list[list[int]] = []
        for cue in cues:
            word = bisect_right(starts, cue) - 1
            first, last = max(word - self._reach, 0), min(word + self._reach, len(starts))
            if near and first <= near[-1][1]:
                near[-1][1] = last
            else:
                near.append([first, last])
        return [(k, min(k + PIECE + self._reach, last)) for first, last in near
                for k in range(first, last, PIECE)]


@lru_cache(maxsize=2)
def _scanner(notices: tuple) -> Scanner:
    return Scanner({licence: list(texts) for licence, texts in notices})


def find_notices(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per notice: document id, ``licence``, character range, share of the
    compressed size ``saved``, and the words ``missing`` and ``extra`` in its wording."""
    known = tuple((k, tuple(v)) for k, v in (notices or NOTICES).items())
    id_type = docs.schema[doc_id].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> dict | None:
        scanner = _scanner(known)
        rows = [(k, n) for k, t in enumerate(strings(batch.column(1))) for n in scanner.scan(t)]
        if not rows:
            return None
        own = batch.column(0).take(pa.array([k for k, _ in rows]))
        kinds = {"licence": pa.string(), "start": pa.int64(), "end": pa.int64(), "saved": pa.float64(),
                 "missing": pa.list_(pa.string()), "extra": pa.list_(pa.string())}
        return {"id": own} | {c: pa.array([n[c] for _, n in rows], kind) for c, kind in kinds.items()}

    return map_batches(docs.select(doc_id, text), run,
                       f"id {id_type}, licence string, start long, end long, saved double, "
                       "missing array<string>, extra array<string>").withColumnRenamed("id", doc_id)
