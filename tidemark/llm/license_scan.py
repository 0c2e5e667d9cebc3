"""License statements, notices and whole texts found by winnowed fingerprints and banded alignment.

Each template is reduced to fingerprints: the smallest hash of every few
neighbouring word runs.  A document that shares enough of them is aligned with
the template around the diagonal of a shared run, which tells how much of the
template it holds, and where.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import MIX_A, MIX_B, batch, short_batches, utf8, word_hashes
from tidemark.llm.decontaminate import words

#: Whole license texts, one file for each license.
TEXTS = Path(__file__).parent / "license_texts"

#: What statements call a license.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "EPL-1.0": ("the Eclipse Public License, version 1.0",),
    "EPL-2.0": ("the Eclipse Public License, version 2.0",),
    "BSL-1.0": ("the Boost Software License, version 1.0",),
    "CC0-1.0": ("CC0 1.0", "the Creative Commons CC0 1.0 Universal"),
    "Unlicense": ("the Unlicense",),
    "Zlib": ("the zlib License",),
    "GFDL-1.2": ("the GNU Free Documentation License, version 1.2",),
    "GFDL-1.3": ("the GNU Free Documentation License, version 1.3",),
}
STATEMENTS = ("Licensed under {}", "Released under {}", "This work is licensed under {}")

#: Kinds and versions of the GNU licenses and of the Creative Commons licenses.
GNU = {"GPL": ("General Public License", ("1", "2", "3")), "AGPL": ("Affero General Public License", ("3",)),
       "LGPL": ("Lesser General Public License", ("2.1", "3"))}
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: File headers and opening sentences.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE "
                "(\"AGREEMENT\"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT."),
    "EPL-1.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",),
}
GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation")
COMMONS_TEXT = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
                "Creative Commons {} 4.0 International Public License")


def common_templates() -> dict[str, tuple[str, ...]]:
    """Statements, notices and whole texts of the common licenses, by SPDX identifier (GPL, LGPL, AGPL, BSD if no version is told)."""
    found = defaultdict(list)
    names = {k: list(v) for k, v in NAMES.items()}
    for short, (name, versions) in GNU.items():
        found[short].append(GNU_NOTICE.format(name))
        for v in versions:
            license = f"{short}-{v if '.' in v else v + '.0'}"
            names[license] = [f"the GNU {name}, version {v}", f"the GNU {short}, version {v}", f"the {short}v{v}"]
            found[license].append(f"{GNU_NOTICE.format(name)}, either version {v} of the License, or (at your option) any later version")
            found[license].append(f"{GNU_NOTICE.format(name)}; version {v} of the License")
    for short, name in COMMONS.items():
        found[f"CC-{short}-4.0"].append(COMMONS_TEXT.format(name))
        for v in ("2.0", "2.5", "3.0", "4.0"):
            place = "International" if v == "4.0" else "Unported" if v == "3.0" else "Generic"
            names[f"CC-{short}-{v}"] = [f"CC {short} {v}", f"a Creative Commons {name} {v} {place} License"]
    for license, called in names.items():
        found[license] += [s.format(name) for s in STATEMENTS for name in called] + [f"SPDX-License-Identifier: {license}"]
    for license, notices in NOTICES.items():
        found[license] += notices
    for path in sorted(TEXTS.glob("*.txt")):
        found[path.stem].append(path.read_text(encoding="utf-8"))
    return {license: tuple(texts) for license, texts in found.items()}


#: Words that tell neighbouring licenses apart, besides numbers. A match has the same ones as its template.
KINDS = frozenset(b"affero lesser noncommercial noderivatives noderivs sharealike nc nd sa".split())
TELLING = KINDS | frozenset(b"apache mit isc bsd mozilla mpl eclipse epl boost cc0 unlicense zlib documentation gpl lgpl agpl "
                            b"gplv1 gplv2 gplv3 lgplv2 lgplv3 agplv3".split())
#: Words from which a template counts as long, and from which it counts as a whole text, whose sections may be numbered otherwise.
LONG, WHOLE = 20, 90
#: Words of a whole text that may hold its title.
TITLE = 12
#: Words of a run and neighbouring runs of which one is a fingerprint, for short and for long templates:
#: any three common words in a row share one of a short template, any five one of a long template.
SHORT_RUNS, LONG_RUNS = (2, 2), (4, 2)
#: Words by which an alignment may leave its diagonal; one more for every hundred words of the template.
BAND = 4
#: Share of a template's words that a report needs.
COVERAGE = 0.85

MATCHES_DDL = "doc_id long, licenses array<struct<license: string, coverage: double, start: long, end: long>>"
MATCHES = pa.schema([("doc_id", pa.int64()), ("licenses", pa.list_(pa.struct([
    ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])))])


def fingerprints(hashes: np.ndarray, run: int = 2, winnow: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed fingerprints of a word sequence and the positions of their runs."""
    if len(hashes) < run:
        return hashes[:0], np.arange(0)
    count = len(hashes) - run + 1
    runs = hashes[:count]
    for k in range(1, run):
        runs = (runs * MIX_A + hashes[k:count + k]) * MIX_B
    runs = runs ^ (runs >> np.uint64(31))
    if count < winnow:
        return runs, np.arange(count)
    windows = np.lib.stride_tricks.sliding_window_view(runs, winnow)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return runs[at], at


def places(template: list[bytes]) -> dict[bytes, int]:
    """For each word of a template, the bits of its positions."""
    found: dict[bytes, int] = defaultdict(int)
    for k, word in enumerate(template):
        found[word] |= 1 << k
    return dict(found)


def reach(at: dict[bytes, int], size: int, text: list[bytes], diagonal: int, band: int) -> tuple[int, int]:
    """Most template words matched in order near a diagonal, and the first end of so many.

    One row of the alignment is a number whose bits are template words: a cleared
    bit stands for one more match, and an addition carries matches over the row.
    """
    free = full = (1 << size) - 1
    near = (1 << 2 * band + 1) - 1
    held = end = 0
    for j in range(max(diagonal - band, 0), min(diagonal + size + band, len(text))):
        here = at.get(text[j], 0)
        if here:
            low = j - diagonal - band
            here &= free & (near << low if low > 0 else near >> -low)
            if here:
                free = (free + here | free - here) & full
                if size - free.bit_count() > held:
                    held, end = size - free.bit_count(), j + 1
    return held, end


def aligned(template: list[bytes], text: list[bytes], diagonal: int, band: int = BAND) -> tuple[int, int, int]:
    """Most template words matched in order near a diagonal, and the span of text words that they take.

    ``diagonal`` is the text position at which the template's first word would
    stand.  The span ends where so many words are first matched, and starts as
    late as they allow.
    """
    held, end = reach(places(template), len(template), text, diagonal, band)
    if not held:
        return 0, 0, 0
    back = text[max(diagonal - band, 0):end][::-1]
    return held, end - reach(places(template[::-1]), len(template), back, end - len(template) - diagonal, band)[1], end


def told(some: list[bytes], whole: bool = False) -> frozenset[bytes]:
    """The words that tell neighbouring licenses apart; of whole texts, only kinds, as names and numbers occur in other places."""
    if whole:
        return KINDS.intersection(some)
    bare = (w[1:] if w[:1] == b"v" and w[1:].isdigit() else w for w in some)
    return frozenset(w for w in bare if w in TELLING or w.isdigit() and w != b"0")


def same_license(template: list[bytes], span: list[bytes]) -> bool:
    """Whether a span tells the template's license, not a neighbour's."""
    if len(template) < WHOLE:
        return told(template) == told(span)
    return told(template[:TITLE], True) <= told(span, True) <= told(template, True)


def diagonals(hits: list[tuple[int, int]], least: int, band: int) -> Iterator[int]:
    """Diagonals near which ``least`` fingerprints of a template are shared, best first, none within the band of a better one.

    ``hits`` are text and template positions of shared fingerprints.
    """
    count = Counter(j - i for j, i in set(hits))
    order = np.array(sorted(count))
    single = np.array([count[d] for d in order.tolist()])
    sums = np.concatenate([[0], np.cumsum(single)])
    low, high = np.searchsorted(order, order - band), np.searchsorted(order, order + band, "right")
    near, free = sums[high] - sums[low], np.ones(len(order), bool)
    for k in np.lexsort((order, -single, -near)):
        if near[k] >= least and free[k]:
            free[low[k]:high[k]] = False
            yield int(order[k])


def stray(size: int) -> int:
    """Words by which the alignment of a template may leave its diagonal: never so many that it meets a neighbouring copy."""
    return min(BAND + size // 100, (size - 1) // 2)


def _scan(index, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, needs, tables = index.value
        tables = [(runs, np.array(sorted(holders), np.uint64), holders) for runs, holders in tables]
        for rows in batches:
            out = []
            for text in utf8(rows.column(1)):
                document, found, hits = words(text), set(), defaultdict(list)
                hashes = word_hashes(document)
                have = None
                for runs, known, holders in tables:
                    marks, at = fingerprints(hashes, *runs)
                    for k in np.flatnonzero(known[np.searchsorted(known[:-1], marks)] == marks) if len(known) else ():
                        have = have or set(document)
                        for key, place in holders[int(marks[k])]:
                            if needs[key] <= have:
                                hits[key].append((int(at[k]), place))
                for key, shared in hits.items():
                    template = templates[key]
                    size, band = len(template), stray(len(template))
                    for diagonal in diagonals(shared, max(1, size // 30 if size >= LONG else 1), band):
                        held, start, end = aligned(template, document, diagonal, 2 * band)
                        if held >= coverage * size and same_license(template, document[start:end]):
                            found.add((start, end, held, held / size, key[0]))
                out.append([{"license": n, "coverage": c, "start": s, "end": e} for s, e, _, c, n in best(found)])
            yield batch(MATCHES, (rows.column(0), out))
    return run


def best(found: set[tuple[int, int, int, float, str]]) -> list[tuple[int, int, int, float, str]]:
    """Matches (start, end, words held, coverage, name) by start; of overlapping ones that with most words held beyond those missing."""
    kept: list[tuple[int, int, int, float, str]] = []
    for match in sorted(found, key=lambda m: (m[2] / m[3] - 2 * m[2], -m[3], m)):
        k = bisect(kept, match)
        if (k == 0 or kept[k - 1][1] <= match[0]) and (k == len(kept) or match[1] <= kept[k][0]):
            kept.insert(k, match)
    return kept


def licenses(documents: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, licenses`` for every row of ``documents(doc_id, text)``.

    ``licenses`` lists the license statements, notices and texts by position: the
    license, the share of the template's words that the text holds in order, and
    the span of words (letters and digits, end exclusive) that holds them.
    ``templates`` gives each license its templates, of two words at least; without
    it, those of the common licenses are used.  Words that tell neighbouring
    licenses apart, such as version numbers, must be the template's.  Null and
    empty texts have none; very long texts are read whole, in time that grows with
    their length.
    """
    held = {(name, k): words(text.encode()) for name, texts in (templates or common_templates()).items() for k, text in enumerate(texts)}
    needs = {key: frozenset(w for w in t if w in TELLING) if len(t) < WHOLE else told(t[:TITLE], True) for key, t in held.items()}
    tables = []
    for runs, long in ((SHORT_RUNS, False), (LONG_RUNS, True)):
        holders = defaultdict(list)
        for key, template in held.items():
            if (len(template) >= LONG) == long:
                for mark, at in zip(*fingerprints(word_hashes(template), *runs)):
                    holders[int(mark)].append((key, int(at)))
        tables.append((runs, dict(holders)))
    index = documents.sparkSession.sparkContext.broadcast((held, needs, tables))
    return short_batches(documents.select(F.col("doc_id").cast("long"), "text")).mapInArrow(_scan(index, coverage), MATCHES_DDL)
