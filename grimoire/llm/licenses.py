"""License texts and notices inside documents, found by patience alignment.

Places where many of a template's words stand close together are aligned with
the template: words that occur once in both are anchors, the longest increasing
run of anchors is kept, and the gaps between them are aligned in the same way.
The share of the template's words that get aligned is its coverage.  Words that
decide which license it is, such as its name and version, must all be there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import coded_words, slices

COVERAGE = 0.8

#: Licenses as notices name them.
NAMES = {
    "MIT": ["MIT License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    **{f"MPL-{v}": [f"Mozilla Public License, Version {v}", f"Mozilla Public License, v. {v}", f"Mozilla Public License {v}", f"MPL {v}"] for v in ("1.1", "2.0")},
    **{f"EPL-{v}": [f"Eclipse Public License, Version {v}", f"Eclipse Public License v {v}", f"Eclipse Public License {v}"] for v in ("1.0", "2.0")},
    **{
        f"{short}-{v}": [
            *(f"GNU {kind}General Public License{by}{n}" for by in (" version ", " v", " ") for n in {v, v.removesuffix(".0")}),
            *(f"{gnu}{short}{by}{n}" for gnu in ("", "GNU ") for by in (" version ", " v", "v", " ", "-") for n in {v, v.removesuffix(".0")}),
        ]
        for short, kind, v in (
            ("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"),
        )
    },
    **{
        f"CC-{short}-{v}": [f"CC {short} {v}", f"CC-{short}-{v}", f"Creative Commons {name} {v}"]
        for short, name in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for v in ("2.0", "2.5", "3.0", "4.0")
    },
    "CC0-1.0": ["CC0 1.0", "CC0-1.0", "Creative Commons Zero"],
}

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the *GNU {kind}General Public
    License* as published by the Free Software Foundation, either *version {version}* of the License, or (at your option) any
    *later* version."""
GNU_TEXT = """*GNU {kind}General Public License Version {version}*, {date} Free Software Foundation, Inc. Everyone is permitted to
    copy and distribute verbatim copies of this license document, but changing it is not allowed."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to *endorse* or promote
    products derived from this software without specific prior written permission."""

#: Notices and license texts, word for word.  Between asterisks stand the deciding words, which a text must have unbroken.
TEMPLATES = {
    "All rights reserved": "*All rights reserved.*",
    "MIT notice": "Released under the *MIT* License.",
    "Apache-2.0 notice": "Licensed under the *Apache* License, Version *2.0*.",
    "GPL-3.0 notice": "This work is licensed under the *GNU General Public License, version 3*.",
    "CC-BY-NC-4.0 notice": "Licensed under *CC BY-NC 4.0*.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the *Apache* License, Version *2.0* (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted. The software is provided "as is" and the author *disclaims* all warranties""",
    "BSD-2-Clause": BSD_2,
    "BSD-3-Clause": f"{BSD_2} 3. {BSD_NAMES}",
    "BSD-4-Clause": f"""{BSD_2} 3. All *advertising* materials mentioning features or use of this software must display the following
        acknowledgement: This product includes software developed by the organization. 4. {BSD_NAMES}""",
    "zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
        any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions""",
    "Unlicense": """This is free and unencumbered software released into the *public domain*. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
        transmit the Software, and to prepare derivative works of the Software""",
    "Apache-2.0 text": """*Apache* License Version *2.0*, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
        REPRODUCTION, AND DISTRIBUTION""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the *Mozilla Public License*, v. *2.0*. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "MPL-2.0 text": """*Mozilla Public License Version 2.0* 1. Definitions 1.1. "Contributor" means each individual or legal entity
        that creates, contributes to the creation of, or owns Covered Software.""",
    **{
        f"{name}-or-later": GNU_HEADER.format(kind=kind, version=version)
        for name, kind, version in (
            ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"),
        )
    },
    **{
        f"{name} text": GNU_TEXT.format(kind=kind, version=version, date=date)
        for name, kind, version, date in (
            ("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"), ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
            ("LGPL-3.0", "Lesser ", "3", "29 June 2007"), ("AGPL-3.0", "Affero ", "3", "19 November 2007"),
        )
    },
    # Finds are reported without the number of the wording.
    **{
        f"{name} notice, wording {n}": f"{opening} *{wording}*"
        for name, wordings in NAMES.items()
        for n, (opening, wording) in enumerate(product(("under the", "under"), wordings), 1)
    },
    **{f"{name} identifier": f"*SPDX-License-Identifier: {name}*" for name in NAMES},
}


def plain(word: str) -> str:
    """Lower case, without marks at the ends."""
    return re.sub(r"^\W+|\W+$", "", word.lower())


def marked_words(template: str) -> list[tuple[str, bool]]:
    """The words of a template, and whether they are deciding ones."""
    return [(word, i % 2 == 1) for i, part in enumerate(template.split("*")) for word in map(plain, part.split()) if word]


def decided(pairs: list[tuple[int, int]], deciding: list[int]) -> bool:
    """Whether all deciding places of a template are aligned, and neighbours among them with neighbours in the text."""
    at = {j: i for i, j in pairs}
    return all(j in at for j in deciding) and all(at[k] - at[j] == 1 for j, k in zip(deciding, deciding[1:], strict=False) if k - j == 1)


def longest_only(found: list[tuple[dict, set[int]]]) -> list[dict]:
    """Finds with their aligned places in the text, less those that share most of their places with a longer one."""
    kept: list[tuple[dict, set[int]]] = []
    for find, places in sorted(found, key=lambda f: (-len(f[1]), -f[0]["coverage"], f[0]["license"])):
        if all(2 * len(places & others) <= len(places) for _, others in kept):
            kept.append((find, places))
    return sorted((find for find, _ in kept), key=lambda f: (f["first_word"], f["license"]))


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers ascend."""
    tops: list[int] = []
    last: list[int] = []
    before = []
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(last[pile - 1] if pile else -1)
        tops[pile : pile + 1], last[pile : pile + 1] = [value], [i]
    run, at = [], last[-1] if last else -1
    while at >= 0:
        run.append(pairs[at])
        at = before[at]
    return run[::-1]


def patience(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of aligned places of two word lists."""
    aligned, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            aligned.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            aligned.append((b, d))
        once = [{w for w, n in Counter(side).items() if n == 1} for side in (text[a:b], template[c:d])]
        where = {w: j for j, w in enumerate(template[c:d], c)}
        anchors = longest_increasing([(i, where[w]) for i, w in enumerate(text[a:b], a) if w in once[0] & once[1]])
        if anchors:
            aligned += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if i + 1 < k and j + 1 < m]
    return sorted(aligned)


def dense(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretch of an alignment with the most pairs, less the text's surplus words between them.

    Without it, ordinary words before or after a license would count as parts of it.
    """
    best, start, score = (0, 0, 0), 0, 0
    for n, (i, j) in enumerate(pairs):
        if n:
            score -= max(0, (i - pairs[n - 1][0]) - (j - pairs[n - 1][1]))
        if score < 0:
            start, score = n, 0
        score += 1
        if score >= best[0]:
            best = (score, start, n + 1)
    return pairs[best[1] : best[2]]


def aligned(text: list[str], template: list[str], reach: int, least: float) -> list[tuple[int, int]]:
    """The template's words in the text, if `least` of them stand within the first `reach` words.

    What comes before the first of them is then left out, so that the whole template is within reach.
    """
    pairs = patience(text[:reach], template)
    if len(pairs) < least * len(template):
        return []
    first = dense(pairs)[0][0]
    pairs = dense([(first + i, j) for i, j in patience(text[first : first + reach], template)])
    return pairs if len(pairs) >= least * len(template) else []


def found_in(texts: pa.Array, templates: Mapping[str, str], least: float) -> list[list[dict]]:
    """The templates found in each text, in order of their first word."""
    marked = {name: marked_words(text) for name, text in templates.items()}
    out = []
    for start, stop in slices(texts):
        codes, distinct, offsets = coded_words(texts.slice(start, stop - start))
        known = [plain(w) for w in distinct.to_pylist()]
        rows: list[list[tuple[dict, set[int]]]] = [[] for _ in range(stop - start)]
        vocabulary = set(known)
        for name, pieces in marked.items():
            template, deciding = [w for w, _ in pieces], [j for j, (_, decides) in enumerate(pieces) if decides]
            size = len(template)
            if not size or sum(w in vocabulary for w in template) < least * size or not vocabulary.issuperset(template[j] for j in deciding):
                continue
            wanted = set(template)
            hits = np.append(0, np.cumsum(np.array([w in wanted for w in known], bool)[codes]))
            # A text may have a quarter more words than the template, strewn in between.
            reach = size + size // 4
            ends = np.minimum(np.arange(len(codes)) + reach, len(codes))
            at = np.flatnonzero((hits[ends] - hits[:-1] >= least * size) & (np.diff(hits) > 0))
            free = 0
            for place in at.tolist():
                row = int(np.searchsorted(offsets, place, "right")) - 1
                if place < free:
                    continue
                here = [known[c] for c in codes[place : min(place + 2 * reach, offsets[row + 1])]]
                pairs = aligned(here, template, reach, least)
                if pairs and decided(pairs, deciding):
                    first, free = place - int(offsets[row]), place + pairs[-1][0] + 1
                    find = {
                        "license": name.split(", wording ")[0], "first_word": first + pairs[0][0], "last_word": first + pairs[-1][0],
                        "coverage": len(pairs) / size,
                    }
                    rows[row].append((find, {first + i for i, _ in pairs}))
        out += map(longest_only, rows)
    return out


def licenses(text: Column, templates: Mapping[str, str] = TEMPLATES, least: float = COVERAGE) -> Column:
    """An array of (license, first_word, last_word, coverage) for each template of which `least` is found in a text.

    Words are compared in lower case without marks at their ends.  Those between
    asterisks in a template must all be found, side by side.  A template
    found twice is listed twice, and one that is part of a longer one, such as the
    notice that opens a license, is not listed itself; null and empty texts have an empty array.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("coverage", pa.float64())]))
    scan = F.arrow_udf(
        lambda texts: pa.array(found_in(texts, templates, least), kind),
        "array<struct<license:string,first_word:int,last_word:int,coverage:double>>",
    )
    return scan(text)
