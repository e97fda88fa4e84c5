"""License notices in texts, found by conditional compression and confirmed by their wording.

Around every word that hints at licensing, a block of about a notice's length is compressed
once plainly and once with each known notice as a raw dictionary.  The notices that make it
shorter are ranked by how much they save, and each is then aligned with the block word by
word: the differences in wording decide.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licenses by SPDX identifier, with the names that notices call them by.
NAMES = {
    "MIT": "MIT License",
    "Apache-2.0": "Apache License, Version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Unlicense": "Unlicense",
    "EPL-1.0": "Eclipse Public License, version 1.0",
    "EPL-2.0": "Eclipse Public License, version 2.0",
    "CDDL-1.0": "Common Development and Distribution License, version 1.0",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "Zlib": "zlib License",
    "Artistic-2.0": "Artistic License 2.0",
    "EUPL-1.2": "European Union Public Licence, version 1.2",
    "PostgreSQL": "PostgreSQL License",
    "OFL-1.1": "SIL Open Font License, Version 1.1",
    "ODbL-1.0": "Open Database License, version 1.0",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC0-1.0": "CC0 1.0",
}
#: The headers that the licenses themselves recommend, or their opening sentences.
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
        "version.")
_CONDITIONS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met:")
_TWO_CLAUSES = (_CONDITIONS + " 1. Redistributions of source code must retain the above copyright notice, this list of "
                "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
                "copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
                "other materials provided with the distribution.")
_CC = "This work is licensed under a Creative Commons {} International License."
HEADERS = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0-or-later", _GNU.format("General Public License", "2")),
    ("GPL-3.0-or-later", _GNU.format("General Public License", "3")),
    ("LGPL-2.1-or-later", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0-or-later", _GNU.format("Affero General Public License", "3")),
    ("BSD", _CONDITIONS),
    ("BSD-2-Clause", _TWO_CLAUSES),
    ("BSD-3-Clause", _TWO_CLAUSES + " 3. Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior written "
                     "permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                 "Documentation License, Version 1.3"),
    ("CC-BY-4.0", _CC.format("Attribution 4.0")),
    ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike 4.0")),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial 4.0")),
    ("CC-BY-ND-4.0", _CC.format("Attribution-NoDerivatives 4.0")),
    ("CC-BY-NC-SA-4.0", _CC.format("Attribution-NonCommercial-ShareAlike 4.0")),
    ("CC-BY-NC-ND-4.0", _CC.format("Attribution-NonCommercial-NoDerivatives 4.0")),
)


def _known_notices() -> tuple[tuple[str, str], ...]:
    """Every header, and every license's name in the sentences and tags that usually hold it."""
    notices = list(HEADERS)
    for license_id, name in NAMES.items():
        the = "" if name.startswith("CC") else "the "
        notices += [(license_id, f"{opening} under {the}{name}.") for opening in (
            "Licensed", "Released", "This work is licensed")]
        notices.append((license_id, f"SPDX-License-Identifier: {license_id}"))
    notices += [(license_id, f"SPDX-License-Identifier: {license_id}") for license_id, _ in HEADERS
                if license_id.endswith("-or-later") or license_id == "0BSD"]
    return tuple(notices)


NOTICES = _known_notices()
CUE = re.compile(r"licen[cs]e|permission|redistribut|copyright|public domain|warranty|\bCC(?:0|\s+BY)\b|spdx", re.I)
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Words in which versions and variants of a license differ.
VARIANT = re.compile(r"[\d-]|^(?:lesser|affero)$")
#: Share of a notice's words that may be missing or added.
TOLERANCE = 0.1
#: A notice is aligned with a block that it makes shorter by this share of its own length.  Blocks
#: that hold a notice save 0.3 and more, other text hardly more than 0.15.
LEAST_SAVING = 0.2
MATCHES_DDL = ("array<struct<license:string,start:long,end:long,saving:double,"
               "missing:array<string>,added:array<string>>>")
MATCH = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                   ("saving", pa.float64()), ("missing", pa.list_(pa.string())),
                   ("added", pa.list_(pa.string()))])


def _by_length() -> dict[int, dict[str, list[str]]]:
    """Notices by the power of two that holds all words of one, added ones included, and license.

    The notices of a license that are about as long share one dictionary.
    """
    lengths: dict[int, dict[str, list[str]]] = {}
    for license_id, notice in NOTICES:
        most = int(len(WORD.findall(notice)) * (1 + TOLERANCE))
        lengths.setdefault(max(8, 1 << (most - 1).bit_length()), {}).setdefault(license_id, []).append(notice)
    return lengths


BLOCKS = _by_length()


def candidate_blocks(cues: list[int], words: int, reach: int) -> list[tuple[int, int]]:
    """Ranges of words that hold whole every notice of up to ``reach`` words with a cue in it.

    Each notice lies in the block of its first cue, so a block starts after the cue before.
    """
    return [(max(cue - reach, before + 1), min(cue + reach, words)) for before, cue in zip([-1, *cues], cues)]


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, dict[int, dict[str, zstandard.ZstdCompressor]]]:
    def primed(notices: list[str]) -> zstandard.ZstdCompressor:
        words = "\n".join(" ".join(_words_of(notice)) for notice in notices)
        known = zstandard.ZstdCompressionDict(words.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=19)
        return zstandard.ZstdCompressor(level=19, dict_data=known)

    return zstandard.ZstdCompressor(level=19), {
        reach: {license_id: primed(notices) for license_id, notices in known.items()} for reach, known in BLOCKS.items()}


@lru_cache(maxsize=20_000)
def ranked_licenses(block: str, reach: int) -> list[tuple[float, str]]:
    """(saving, license) of the licenses whose notices of this length shorten the block, best first.

    The saving is a share of the length of the license's shortest such notice.
    """
    plain, primed = _compressors()
    data = block.encode("utf-8", "replace")
    size = len(plain.compress(data))
    savings = [((size - len(compressor.compress(data))) / min(map(len, BLOCKS[reach][license_id])), license_id)
               for license_id, compressor in primed[reach].items()]
    return sorted((s for s in savings if s[0] >= LEAST_SAVING), key=lambda s: (-s[0], s[1]))


@lru_cache(maxsize=None)
def _words_of(notice: str) -> tuple[str, ...]:
    return tuple(word.lower() for word in WORD.findall(notice))


def find_wording(ours: list[str], theirs: tuple[str, ...]) -> list[tuple[int, int, tuple, tuple]]:
    """(start, end, missing words, added words) of each place where ``theirs`` stands in ``ours``.

    At most ``TOLERANCE`` of its words may differ, and none that holds a digit or a hyphen, so
    that versions and variants are told apart.  Places don't overlap; the closest wording wins.
    """
    most = int(TOLERANCE * len(theirs))
    # The best way to each end so far: (differences, -start, missing, added).
    ways = {at: (0, -at, (), ()) for at in range(len(ours))}
    for word in theirs:
        longer = {}
        for at, (cost, start, missing, added) in ways.items():
            if cost < most and not VARIANT.search(word):
                way = (cost + 1, start, (*missing, word), added)
                longer[at] = min(longer.get(at, way), way)
            for end in range(at, min(at + most - cost + 1, len(ours))):
                if ours[end] == word:
                    way = (cost + end - at, start, missing, (*added, *ours[at:end]))
                    longer[end + 1] = min(longer.get(end + 1, way), way)
                if VARIANT.search(ours[end]):
                    break
        ways = longer
    places = []
    for (cost, start, missing, added), end in sorted((way, end) for end, way in ways.items()):
        if all(end <= s or e <= -start for s, e, _, _ in places):
            places.append((-start, end, missing, added))
    return places


def find_notices(text: str) -> list[dict]:
    """All confirmed notices of a text by place, without those inside a longer one.

    Of several notices that fit the same words, the one with the closest wording counts.
    """
    if not CUE.search(text):
        return []
    words, found = list(WORD.finditer(text)), []
    lower, starts = [word[0].lower() for word in words], [word.start() for word in words]
    cues = sorted({max(bisect_right(starts, cue.start()) - 1, 0) for cue in CUE.finditer(text)})
    for reach in BLOCKS:
        for first, last in candidate_blocks(cues, len(words), reach):
            ours = lower[first:last]
            for saving, name in ranked_licenses(" ".join(ours), reach):
                for notice in BLOCKS[reach][name]:
                    for start, end, missing, added in find_wording(ours, _words_of(notice)):
                        begin, stop = words[first + start].start(), words[first + end - 1].end()
                        stop += text.startswith(notice[-1], stop)
                        found.append({"license": name, "start": begin, "end": stop, "saving": saving,
                                      "missing": list(missing), "added": list(added)})
    kept, reached = [], 0
    for match in sorted(found, key=lambda m: (m["start"], -m["end"], len(m["missing"] + m["added"]), -m["saving"])):
        if match["end"] > reached:
            kept.append(match)
            reached = match["end"]
    return kept


def license_notices(column: Column | str) -> Column:
    """The confirmed license notices of a text column, with their place and wording changes.

    Offsets count code points and cover the notice itself.  NULL and empty texts have none.
    """
    @F.arrow_udf(MATCHES_DDL)
    def notices(texts: pa.Array) -> pa.Array:
        return pa.array([find_notices(text or "") for text in texts.to_pylist()], pa.list_(MATCH))

    return notices(column)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per confirmed notice: (id, license, start, end, saving, missing, added)."""
    return docs.select(id_col, F.inline(license_notices(text_col)))
