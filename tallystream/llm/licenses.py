"""Finding license notices in texts.

Texts are cut into overlapping windows of nine words, five shingles of five words each.
A window's MinHash values are looked up among those of the templates' windows; a window
that holds a template's shingle shares each value with probability one fifth or more, so
64 single-value bands miss it with a probability below one in a million.  Each retrieved
template is then measured on the words around the window: the share of its shingles that
they contain.  A template of fewer than five words is one shingle of its own length, which
is looked up directly.  Templates are few and known, so they go to every task, and texts
stay where they are.

Words are runs of letters, digits and characters beyond ASCII.  So the comment marks of
wrapped lines, quotes and punctuation are no part of a notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallystream.llm.words import Words, blocks, mix, scan_words, stretch_keys

SHINGLE, WINDOW_SHINGLES, BANDS = 5, 5, 64

_BETWEEN = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])

#: Common notices by SPDX identifier, as authors put them into files.
NOTICES = {
    "Apache-2.0": [
        "Apache License 2.0",
        "Apache License v2.0",
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "MIT": [
        "MIT License",
        "The MIT License (MIT)",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License v3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL-2.1": [
        "GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License v2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ],
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License v3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "EPL-2.0": ["terms of the Eclipse Public License 2.0 which is available at", "terms of the Eclipse Public License v. 2.0 which is available at"],
    "EPL-1.0": ["the Eclipse Public License v1.0 which accompanies this distribution"],
    "BSD": [
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

#: Identifiers that tags use for a license besides its name above.
TAGS = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"]}

TEMPLATES = {name: texts + [f"SPDX-License-Identifier: {tag}" for tag in TAGS.get(name, [name])] for name, texts in NOTICES.items()}

_TURNS = mix(np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the shingles of all texts, and each text's first."""
    words = scan_words(pa.array(texts, pa.string()), lower=True, between=_BETWEEN)
    at = words.windows(SHINGLE)
    return stretch_keys(words.key, at, at + SHINGLE), np.searchsorted(at, words.first)


def _minima(keys: np.ndarray, begin: np.ndarray, turn: np.uint64) -> np.ndarray:
    """One MinHash value of each window, given by its first shingle."""
    return np.minimum.reduceat(mix(keys * turn), begin)


class Templates:
    """The templates' shingles and MinHash values, and the keys of short templates."""

    def __init__(self, templates: dict[str, list[str]]):
        named = [(name, text) for name, texts in templates.items() for text in texts]
        words = scan_words(pa.array([text for _, text in named], pa.string()), lower=True, between=_BETWEEN)
        if not all(words.counts):
            raise ValueError("a template needs a word")
        self.short: dict[int, dict[int, list[str]]] = {}  #: by length and key, the licenses
        for i in np.flatnonzero(words.counts < SHINGLE).tolist():
            key = int(stretch_keys(words.key, words.first[i : i + 1], words.first[i + 1 : i + 2])[0])
            self.short.setdefault(int(words.counts[i]), {}).setdefault(key, []).append(named[i][0])
        named = [x for x, n in zip(named, words.counts) if n >= SHINGLE]
        self.names = [name for name, _ in named]
        keys, first = _shingles([text for _, text in named])
        self.shingles = [np.unique(keys[a:b]) for a, b in zip(first, first[1:])]
        self.lengths = (np.diff(first) + SHINGLE - 1).tolist()
        begin = [np.arange(a, b, WINDOW_SHINGLES) for a, b in zip(first, first[1:])]
        self.owner = np.repeat(np.arange(len(begin)), [len(x) for x in begin])
        self.values = [_minima(keys, np.concatenate(begin), turn) for turn in _TURNS] if begin else []

    def whole(self, words: Words) -> Iterator[tuple[int, str]]:
        """First word and license of each stretch that equals a short template."""
        for length, licenses in self.short.items():
            at = words.windows(length)
            keys = stretch_keys(words.key, at, at + length)
            for i in np.flatnonzero(np.isin(keys, np.array(list(licenses), np.uint64))).tolist():
                yield from ((int(at[i]), name) for name in licenses[int(keys[i])])

    def retrieved(self, keys: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Pairs of window and template that share a MinHash value, ordered, as rows."""
        pairs = []
        for turn, values in zip(_TURNS, self.values):
            mine = _minima(keys, begin, turn)
            order = np.argsort(values)
            low, high = np.searchsorted(values[order], mine), np.searchsorted(values[order], mine, "right")
            for window in np.flatnonzero(high > low):
                pairs.append(np.column_stack([np.full(high[window] - low[window], window), self.owner[order[low[window] : high[window]]]]))
        return np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), int)


def license_notices(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES, containment: float = 0.8) -> DataFrame:
    """License notices in the whole texts of ``documents`` (doc_id, text).

    A notice is found where a stretch as long as the template contains ``containment`` of
    its five-word shingles, or equals a template of fewer words; words differ only if they do
    beyond the case of A-Z.  Returns
    doc_id, license, first_word (of the best stretch; of equal ones the first) and
    containment, one row for each row of ``documents`` and license found.  Null and
    empty texts have none, an empty table gives no rows, and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for block in blocks(batches):
            words = scan_words(block.column("text"), lower=True, between=_BETWEEN)
            at = words.windows(SHINGLE)
            keys, text = stretch_keys(words.key, at, at + SHINGLE), words.text[at]
            begin = np.flatnonzero((at - words.first[text]) % WINDOW_SHINGLES == 0)
            best: dict[tuple[int, str], tuple[float, int]] = {}
            for word, name in known.whole(words):
                row = int(np.searchsorted(words.first, word, "right")) - 1
                found = (1.0, int(words.first[row]) - word)
                best[row, name] = max(best.get((row, name), found), found)
            for window, template in known.retrieved(keys, begin).tolist() if len(at) else []:
                row, size = text[begin[window]], known.lengths[template] - SHINGLE + 1
                low, high = np.searchsorted(text, [row, row + 1])
                low, high = max(low, begin[window] - size), min(high, begin[window] + size + WINDOW_SHINGLES)
                inside = np.isin(keys[low:high], known.shingles[template])
                for start in np.flatnonzero(inside):
                    share = len(np.unique(keys[low + start : min(low + start + size, high)][inside[start : start + size]])) / len(known.shingles[template])
                    found = (share, -int(at[low + start] - words.first[row]))
                    if share >= containment:
                        best[row, known.names[template]] = max(best.get((row, known.names[template]), found), found)
            rows = sorted(best)
            yield pa.record_batch(
                [
                    block.column("doc_id").take(pa.array([r for r, _ in rows], pa.int64())),
                    pa.array([name for _, name in rows], pa.string()),
                    pa.array([-best[r][1] for r in rows], pa.int64()),
                    pa.array([best[r][0] for r in rows], pa.float64()),
                ],
                ["doc_id", "license", "first_word", "containment"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, license string, first_word long, containment double")


def corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents in ``data_dir``."""
    return license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
