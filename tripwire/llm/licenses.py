"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A sparse logistic regression over word n-grams names the licence family of each
paragraph or says that it is none. It is trained here, on variations of the
notices below against everyday sentences and scrambled notices, and calibrated
on variations that it has not seen. A prediction stands only if the paragraph
also contains most of a notice of that family.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.session import read_table

NONE = "none"
#: Short notices by family, as authors put them into files and pages.
NOTICES = {
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3.",
             "SPDX-License-Identifier: AGPL-3.0-only"],
    "apache": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
               "You may not use this file except in compliance with the Apache License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.",
                 "Licensed under CC BY-NC 4.0."],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License.",
                 "Licensed under CC BY-SA 4.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "Released under the terms of the GNU General Public License.",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "SPDX-License-Identifier: LGPL-2.1-only"],
    "mit": ["Released under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["This file is subject to the terms of the Mozilla Public License, version 2.0.",
            "SPDX-License-Identifier: MPL-2.0"],
    "public-domain": ["This work is dedicated to the public domain.", "Released under CC0 1.0 Universal."],
    "proprietary": ["All rights reserved.", "Copyright 2024 by the publisher. All rights reserved.",
                    "No part of this publication may be reproduced without permission of the publisher."],
}
#: Sentences that use the same words and are no notices.
EVERYDAY = [
    "He lost his driving license last year.", "The restaurant has a license to sell wine.",
    "She asked for permission to leave the room.", "The public library opens at nine.",
    "All seats are reserved for members of the club.", "The apache helicopter landed near the village.",
    "The warranty of the car ends in May.", "A lawyer explained how copyright works in general.",
    "The lecture compares the license terms of many programs.", "We reserved a table under the name of Smith.",
    "Students at MIT released a new version of the robot.", "The gnu grazes on the plains of Africa.",
]
#: Every notice has one of these; a paragraph without any cannot be one.
STEMS = ("licen", "copyright", "reserved", "public domain", "permission", "permitted", "creative commons", "cc by",
         "cc0", "spdx", "gnu ", "redistribut", "reproduced")

FEATURES = 1 << 13
#: Share of a notice's word pairs that a paragraph has to contain.
LEAST_OVERLAP = 0.6
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def _words(paragraph: str) -> list[str]:
    return _WORD.findall(paragraph.lower())


def _features(words: list[str]) -> np.ndarray:
    grams = {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}
    return np.array(sorted({zlib.crc32(g.encode("utf-8", "replace")) % FEATURES for g in grams}), int)


@cache
def _pairs(notice: str) -> frozenset[tuple[str, str]]:
    words = _words(notice)
    return frozenset(zip(words, words[1:]))


def template_overlap(words: list[str], family: str) -> float:
    """The largest share of word pairs of one of the family's notices that is in ``words``."""
    seen = set(zip(words, words[1:]))
    return max(len(_pairs(n) & seen) / len(_pairs(n)) for n in NOTICES[family])


@dataclass
class LicenseModel:
    """Weights per feature and family; ``scale`` makes the probabilities match their frequency."""

    families: list[str]
    weights: np.ndarray
    scale: float = 1.0

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        z = self.scale * self.weights[found].sum(0) / max(1.0, len(found) ** 0.5)
        e = np.exp(z - z.max())
        return e / e.sum()

    def find(self, text: str | None) -> list[tuple[int, str, float]]:
        """(paragraph, family, probability) of each family named in a paragraph; paragraphs are lines, from 0."""
        if not text or not _has_stem(text):
            return []
        found = []
        for place, paragraph in enumerate(text.split("\n")):
            if _has_stem(paragraph):
                # A notice may be one sentence among others, or be written over several of them.
                named = set()
                for part in [*_parts(paragraph), _words(paragraph)]:
                    p = self.probabilities(_features(part))
                    family = self.families[int(p.argmax())]
                    if family != NONE and family not in named and template_overlap(part, family) >= LEAST_OVERLAP:
                        named.add(family)
                        found.append((place, family, float(p.max())))
        return found


def _has_stem(text: str) -> bool:
    low = text.lower()
    return any(s in low for s in STEMS)


def _parts(paragraph: str) -> Iterator[list[str]]:
    return (_words(s) for s in re.split(r"(?<=[.!?])\s+(?=[^\W\d_])", paragraph) if _has_stem(s))


def _variation(notice: str, rng: random.Random, filler: list[str]) -> list[str]:
    """A notice with a word missing now and then and a few other words around it."""
    words = [w for w in _words(notice) if rng.random() > 0.05]
    some = lambda: rng.choices(filler, k=rng.choice((0, 0, 1, 4)))
    return [*some(), *words, *some()]


def train_model(variations: int = 40, passes: int = 12, rate: float = 0.5, seed: int = 3) -> LicenseModel:
    """Train and calibrate on texts of this module alone, the same for every corpus."""
    rng = random.Random(seed)
    filler = [w for s in EVERYDAY for w in _words(s)]
    families = [*NOTICES, NONE]
    rows = [(_features(_variation(n, rng, filler)), k) for k, f in enumerate(NOTICES) for n in NOTICES[f]
            for _ in range(variations)]
    notice_words = [w for notices in NOTICES.values() for n in notices for w in _words(n)]
    for _ in range(variations * 8):
        rows.append((_features(_variation(rng.choice(EVERYDAY), rng, filler)), len(NOTICES)))
        rows.append((_features(rng.choices(notice_words + filler, k=rng.randint(3, 20))), len(NOTICES)))
    rng.shuffle(rows)
    held, rows = rows[:len(rows) // 5], rows[len(rows) // 5:]
    model = LicenseModel(families, np.zeros((FEATURES, len(families))))
    for _ in range(passes):
        for found, k in rows:
            error = -model.probabilities(found)
            error[k] += 1
            model.weights[found] += rate * error / max(1.0, len(found) ** 0.5)
    scales = (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)
    loss = lambda s: -sum(np.log(LicenseModel(families, model.weights, s).probabilities(f)[k] + 1e-12) for f, k in held)
    model.scale = min(scales, key=loss)
    return model


def find_licenses(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """The licence notices of every row of ``docs(doc_id, text)``.

    Returns ``doc_id`` and ``notices``, an array of (``paragraph``, ``family``,
    ``probability``) in the order of the text. Null and empty texts and texts
    without a notice have an empty array. Repeated rows and null ids are treated
    like any other row; other columns are ignored.
    """
    model = model or train_model()

    @F.pandas_udf("array<struct<paragraph:int,family:string,probability:double>>")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.find(t) for t in batch], dtype=object)
    return docs.select("doc_id", found("text").alias("notices"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its number of notices and the families they name, joined by commas."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("families"), "notices")
