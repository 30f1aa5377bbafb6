"""License notices against a count of shared shingles at every word."""

import random
import re

from tallystream.llm.licenses import TEMPLATES, license_notices


def shingled(text, size=5):
    words = re.findall(r"[^\x00-/:-@\[-`{-\x7F]+", (text or "").lower())
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def found(text):
    """Best containment and first word for each license, by trying every stretch."""
    by_size, best = {size: shingled(text, size) for size in range(1, 6)}, {}
    for name, texts in TEMPLATES.items():
        for template in texts:
            size = min(5, len(shingled(template, 1)))
            mine, wanted = by_size[size], shingled(template, size)
            for i, s in enumerate(mine):
                share = len(set(mine[i : i + len(wanted)]) & set(wanted)) / len(set(wanted))
                if s in wanted and share >= 0.8:
                    best[name] = max(best.get(name, (0, 0)), (share, -i))
    return best


def test_notices_equal_search_of_every_stretch(spark):
    rng = random.Random(6)
    fill = lambda: " ".join(rng.choice(["the", "license", "under", "version", "x"]) for _ in range(rng.randrange(30)))
    every = [t for texts in TEMPLATES.values() for t in texts]
    texts = []
    for i in range(150):
        words = rng.choice(every).split()
        if i % 3 == 0 and len(words) > 12:
            words[rng.randrange(len(words))] = "changed"
        texts.append(f"{fill()}\n{' '.join(words)} {fill()}\n{rng.choice(every).upper()}")
    texts += [None, "", "MIT License", fill() * 2000 + " " + every[0], texts[0]]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    got = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(d, name, -i, share) for d, t in rows for name, (share, i) in found(t).items()]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert len(want) > 250


def test_short_notices_and_close_families(spark):
    lesser = "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"
    texts = {
        "Copyright A. Author. All rights reserved.": {"LicenseRef-All-Rights-Reserved"},
        "MIT License": {"MIT"},
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": {"GPL-2.0"},
        f"it {lesser}": {"LGPL-2.1"},
        f"it {lesser.replace('; either version 2.1', ', either version 3')}": {"LGPL-3.0"},
        f"it {lesser.replace('Lesser', 'Affero').replace('; either version 2.1', ', either version 3')}": {"AGPL-3.0"},
        f"it {lesser.replace('Lesser ', '').replace('2.1', '2')}": {"GPL-2.0"},
        "rights reserved": set(),
    }
    got = license_notices(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [{r.license for r in got if r.doc_id == i} for i in range(len(texts))] == [*texts.values()]
    assert license_notices(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), {"B": ["b"]}).first().first_word == 1


#: Openings of license headers as authors wrap them.
HEADERS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""",
    "ISC": """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at the address below.""",
}


def test_wrapped_headers_behind_comment_marks(spark):
    marks = ["", "# ", " * ", "// ", ";; ", "<!-- "]
    cases = [(name, "int x;\n" + "\n".join(mark + line for line in text.split("\n"))) for mark in marks for name, text in HEADERS.items()]
    cases += [
        ("MIT", "tallies (MIT License), 2020"),
        ("MIT", "MIT License, 2020"),
        ("Apache-2.0", "                                 Apache License\n                           Version 2.0, January 2004"),
        ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007"),
        ("LGPL-3.0", "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007"),
    ]
    got = license_notices(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, (name, _) in enumerate(cases)]


def test_empty_table_and_other_columns(spark):
    schema = "doc_id string, text string, license int, containment int"
    assert license_notices(spark.createDataFrame([], schema)).collect() == []
    rows = license_notices(spark.createDataFrame([("a", "MIT License", 1, 2), (None, None, 1, 2)], schema)).collect()
    assert [tuple(r) for r in rows] == [("a", "MIT", 0, 1.0)]
