"""Find licence notices in documents.

A logistic regression over hashed one- and two-word n-grams reads every line of a
document and names the licence family whose notices it resembles, or none. It learns
from notice templates in many variations and from ordinary lines of the corpus, and its
scores are calibrated on lines it has not seen: below the calibrated limit a line is
unknown. A comparison with the family's templates then confirms or rejects what is left.
Kindred licences differ in a few words only, so a notice must also hold the words that tell
its family from the others, and none that deny the licence.

Notices are often wrapped. The lines of a paragraph, up to one without words, are therefore
also joined and read together, in runs long enough for every template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.llm.shared_tables import without
from estrella.llm.text_blocks import LOWER_ASCII, TextBlock, blocks, mix

# Short notices as authors write them, by family.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
            "SPDX-License-Identifier: MIT"],
    "bsd": ["Distributed under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
             "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
             "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "isc": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
            "SPDX-License-Identifier: ISC"],
    "epl-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
                "SPDX-License-Identifier: EPL-2.0"],
    "bsl-1.0": ["Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc0": ["Released into the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright to this work."],
    "reserved": ["All rights reserved.", "Copyright by the authors. All rights reserved.",
                 "No part of this publication may be reproduced without prior written permission of the publisher."],
}
FAMILIES = list(TEMPLATES)

# Conditions that tell kindred licences apart, as they read once case and punctuation are gone.
LESSER, AFFERO = r"lesser general|library general|\blgpl", r"affero|\bagpl"
NON_COMMERCIAL, SHARE_ALIKE, NO_CHANGES = r"non ?commercial|\bby nc\b", r"share ?alike|\bby (nc )?sa\b", r"no ?deriv|\bby (nc )?nd\b"
GNU, COMMONS = r"general public licen|gpl", r"creative commons|\bcc by\b"
# What a notice of each family must hold, all of it, and what it must not hold.
TOLD_BY = {
    "apache-2.0": ([r"\bapache\b"], []),
    "mit": ([r"\bmit\b|free of charge"], []),
    "bsd": ([r"\bbsd\b|source and binary"], []),
    "gpl": ([GNU], [LESSER, AFFERO]),
    "lgpl": ([GNU, LESSER], [AFFERO]),
    "agpl": ([GNU, AFFERO], [LESSER]),
    "isc": ([r"\bisc\b|with or without fee"], []),
    "epl-2.0": ([r"\beclipse\b|\bepl\b"], []),
    "bsl-1.0": ([r"\bboost\b|\bbsl\b"], []),
    "unlicense": ([r"unlicense|unencumbered"], []),
    "mpl-2.0": ([r"\bmozilla\b|\bmpl\b"], []),
    "cc-by": ([COMMONS], [NON_COMMERCIAL, SHARE_ALIKE, NO_CHANGES]),
    "cc-by-sa": ([COMMONS, SHARE_ALIKE], [NON_COMMERCIAL, NO_CHANGES]),
    "cc-by-nc": ([COMMONS, NON_COMMERCIAL], [SHARE_ALIKE, NO_CHANGES]),
    "cc-by-nd": ([COMMONS, NO_CHANGES], [NON_COMMERCIAL, SHARE_ALIKE]),
    "cc-by-nc-sa": ([COMMONS, NON_COMMERCIAL, SHARE_ALIKE], [NO_CHANGES]),
    "cc-by-nc-nd": ([COMMONS, NON_COMMERCIAL, NO_CHANGES], [SHARE_ALIKE]),
    "cc0": ([r"\bcc0\b|waived all copyright"], []),
    "reserved": ([r"rights reserved|without prior written permission"], []),
}
# "Not licensed under", "no longer available under" and the like.
DENIED = re.compile(r"\b(not|never|no longer|isn t|aren t|wasn t) (\w+ ){0,2}"
                    r"(licensed|released|distributed|available|published|provided|covered|governed|subject) (under|by|to)\b")
VARIATIONS = 40
# Bound of the sample of ordinary lines to learn from.
ORDINARY_LINES = 4_000
BUCKETS = 1 << 13
# Share of ordinary lines that may pass the calibrated limit.
FALSE_ALARMS = 0.001
# Share of template variations that may stay below it.
MISSED_NOTICES = 0.005
# A notice is confirmed when it and a template share this much of their word pairs.
MIN_SIMILARITY = 0.6
# Families below this probability are not compared with a notice.
LIKELY = 0.01
# Words of the longest wrapped notice: the longest template with some words in between.
NOTICE_WORDS = 3 * max(len(t.split()) for family in TEMPLATES.values() for t in family) // 2

_FOLDED = LOWER_ASCII.copy()
_FOLDED[:128][~np.isin(np.arange(128), [*range(48, 58), *range(65, 91), *range(97, 123), 10])] = 0x20


@dataclass
class NoticeModel:
    weights: np.ndarray  # n-gram buckets x families, and a last row of constants
    limit: float         # least probability of any known family


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram hashes and the line of each, and the start and end of the lines that hold words."""
    folded = TextBlock(_FOLDED[block.data], block.bounds)
    line_start, line_end = folded.lines()
    starts, ends = folded.words()
    line = np.searchsorted(line_start, starts, side="right") - 1
    filled, line = np.unique(line, return_inverse=True)
    words = folded.hashes(starts, ends)
    pairs = mix(words[:-1] + np.uint64(3) * words[1:])
    inside = line[:-1] == line[1:]
    grams = np.concatenate([words, pairs[inside]])
    owner = np.concatenate([line, line[:-1][inside]])
    order = np.argsort(owner, kind="stable")
    return grams[order], owner[order], line_start[filled], line_end[filled]


def _scores(grams: np.ndarray, owner: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of each family for each line; what is missing to one is that of no notice."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    rows = weights[(grams % np.uint64(BUCKETS)).astype(np.int64)]
    count = np.diff(np.append(first, len(owner)))[:, None]
    margin = np.add.reduceat(rows, first, axis=0) / np.sqrt(count) + weights[-1] if len(first) else rows
    margin = np.hstack([margin, np.zeros((len(margin), 1), margin.dtype)])
    grown = np.exp(margin - margin.max(axis=1, keepdims=True))
    return (grown / grown.sum(axis=1, keepdims=True))[:, :-1]


def _joined_lines(block: TextBlock, weights: np.ndarray, limit: float) -> Iterator[tuple[list[tuple[int, int]], np.ndarray]]:
    """Runs of two and more lines of a paragraph that resemble a notice: their lines and scores."""
    folded = TextBlock(_FOLDED[block.data], block.bounds)
    line_start, line_end = folded.lines()
    starts, ends = folded.words()
    filled, first = np.unique(np.searchsorted(line_start, starts, side="right") - 1, return_index=True)
    if len(filled) < 2:
        return
    line_start, line_end, first = line_start[filled], line_end[filled], np.append(first, len(starts))
    feeds = np.cumsum(folded.data == 10)[line_start]
    text = block.text_of(line_start)
    goes_on = np.append((np.diff(feeds) == 1) & (text[1:] == text[:-1]), False)
    words = folded.hashes(starts, ends)
    pairs = mix(words[:-1] + np.uint64(3) * words[1:])
    sums = []
    for grams in (words, pairs):
        total = np.zeros((len(grams) + 1, weights.shape[1]))
        np.cumsum(weights[(grams % np.uint64(BUCKETS)).astype(np.int64)], axis=0, out=total[1:])
        sums.append(total)
    top = np.flatnonzero(goes_on)
    last = top + 1
    while len(top):
        a, b = first[top], first[last + 1]
        margin = (sums[0][b] - sums[0][a] + sums[1][b - 1] - sums[1][a]) / np.sqrt(2 * (b - a) - 1)[:, None] + weights[-1]
        margin = np.hstack([margin, np.zeros((len(margin), 1))])
        grown = np.exp(margin - margin.max(axis=1, keepdims=True))
        scores = (grown / grown.sum(axis=1, keepdims=True))[:, :-1]
        for i in np.flatnonzero(scores.sum(axis=1) >= limit).tolist():
            lines = slice(top[i], last[i] + 1)
            yield list(zip(line_start[lines].tolist(), line_end[lines].tolist())), scores[i]
        # One more line, unless those between the first and the last would hold a whole notice.
        longer = goes_on[last] & (first[last + 1] - first[top + 1] < NOTICE_WORDS)
        top, last = top[longer], last[longer] + 1


def _variations() -> tuple[list[str], list[int]]:
    """Templates with words dropped, cut short, or set between names and years."""
    rng = np.random.default_rng(11)
    lines, labels = [], []
    for k, family in enumerate(FAMILIES):
        for template in TEMPLATES[family]:
            words = template.split()
            for n in range(VARIATIONS):
                kept = [w for w in words if n == 0 or rng.random() > 0.08] or words
                lead = ["Copyright", str(rng.integers(1990, 2030)), f"name{rng.integers(500)}"] if n % 4 == 1 else []
                lines.append(" ".join(lead + kept))
                labels.append(k)
    return lines, labels


def fit(ordinary: list[str]) -> NoticeModel:
    """Train on template variations and ordinary lines; every fourth of these only calibrates."""
    lines, labels = _variations()
    known = _template_pairs()
    ordinary = [x for x in ordinary if x.strip() and max(_similarity(x, known[f]) for f in FAMILIES) < 0.3]
    tested, learnt = ordinary[::4], [x for i, x in enumerate(ordinary) if i % 4]
    lines, labels = lines + learnt, np.array(labels + [len(FAMILIES)] * len(learnt))
    grams, owner, *_ = _features(TextBlock.of([x.replace("\n", " ") for x in lines]))
    filled = np.unique(owner)
    x = np.zeros((len(filled), BUCKETS + 1), np.float32)
    np.add.at(x, (owner, (grams % np.uint64(BUCKETS)).astype(np.int64)), 1)
    x /= np.sqrt(np.maximum(1, x.sum(axis=1, keepdims=True)))
    x[:, -1] = 1
    target = (labels[:, None] == np.arange(len(FAMILIES))).astype(np.float32)[:len(x)]
    w = np.zeros((BUCKETS + 1, len(FAMILIES)), np.float32)
    w[-1] = -1 - np.log(len(FAMILIES))  # set, not learnt: a line of unseen words is no notice
    step = np.zeros_like(w[:-1])
    for _ in range(150):
        margin = np.hstack([x @ w, np.zeros((len(x), 1), np.float32)])
        p = np.exp(margin - margin.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        step = 0.9 * step + x[:, :-1].T @ (target - p[:, :-1]) / len(x) - 1e-5 * w[:-1]
        w[:-1] += 4 * step
    limit = 0.5
    if tested:
        grams, owner, *_ = _features(TextBlock.of([t.replace("\n", " ") for t in tested]))
        seen = _scores(grams, owner, w).sum(axis=1)
        limit = max(limit, float(np.quantile(seen, 1 - FALSE_ALARMS))) if len(seen) else limit
    # However odd some ordinary lines are, nearly all variations of the templates must pass.
    notices = 1 - p[target.any(axis=1), -1]
    return NoticeModel(w, min(limit, 0.9, float(np.quantile(notices, MISSED_NOTICES))))


def _folded_words(line: str) -> list[str]:
    return _FOLDED[np.frombuffer(line.encode("utf-8"), np.uint8)].tobytes().decode("utf-8", "replace").split()


def _pairs(line: str) -> set[tuple[str, str]]:
    words = _folded_words(line)
    return set(zip(words, words[1:])) or {(w, "") for w in words}


def _template_pairs() -> dict[str, list[set]]:
    return {family: [_pairs(t) for t in TEMPLATES[family]] for family in FAMILIES}


def _similarity(line: str, templates: list[set]) -> float:
    """Largest share of a template's word pairs that the line holds."""
    found = _pairs(line)
    return max(len(found & t) / len(t) for t in templates)


def _told_apart(line: str, family: str) -> bool:
    """Whether the line holds what distinguishes the family, and does not deny the licence."""
    plain = " ".join(_folded_words(line))
    needed, barred = TOLD_BY[family]
    return (all(re.search(p, plain) for p in needed) and not any(re.search(p, plain) for p in barred)
            and not DENIED.search(plain))


def _named_family(line: str, scores: np.ndarray, known: dict[str, list[set]]) -> tuple[str, float, bool]:
    """Family, similarity and whether it is confirmed: the likeliest family that can be, or else the likeliest."""
    likely = [FAMILIES[k] for k in np.argsort(-scores, kind="stable").tolist() if scores[k] >= LIKELY]
    for family in likely:
        near = _similarity(line, known[family])
        if near >= MIN_SIMILARITY and _told_apart(line, family):
            return family, near, True
    best = FAMILIES[int(scores.argmax())]
    return best, _similarity(line, known[best]), False


def scan_notices(docs: DataFrame, model: NoticeModel, text: str = "text") -> DataFrame:
    """Replace the text column by the licence notices that each document holds.

    Adds ``notices`` (start and end byte, family, probability of being a notice as ``score``,
    similarity to the closest template, confirmed), ``licence`` (family of the best confirmed notice, ``unknown`` if there are only
    unconfirmed ones, null if there are none) and ``n_families`` of confirmed notices. A notice is a
    line, or several lines of a paragraph that only together are confirmed. Null and empty texts have
    no notices. Existing columns of these names are replaced.
    """
    source = without(docs.withColumn("_text", F.col(text).cast("string")), text, "notices", "licence", "n_families")
    columns = source.columns[:-1]
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])
    notice = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("family", pa.string()), ("score", pa.float64()),
                        ("similarity", pa.float64()), ("confirmed", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _template_pairs()
        for piece, block in blocks(batches, "_text"):
            found: list[list[dict]] = [[] for _ in range(block.count)]
            grams, owner, start, end = _features(block)
            scores = _scores(grams, owner, model.weights)
            read = lambda a, b: block.data[a:b].tobytes().decode("utf-8", "replace")
            for i in np.flatnonzero(scores.sum(axis=1) >= model.limit) if len(scores) else ():
                doc = int(block.text_of(start[i:i + 1])[0])
                family, near, confirmed = _named_family(read(start[i], end[i]), scores[i], known)
                found[doc].append({"start": int(start[i] - block.bounds[doc]), "stop": int(end[i] - block.bounds[doc]),
                                   "family": family, "score": float(scores[i].sum()), "similarity": near,
                                   "confirmed": confirmed})
            wrapped = []
            for lines, chances in _joined_lines(block, model.weights, model.limit):
                family, near, confirmed = _named_family(read(lines[0][0], lines[-1][1]), chances, known)
                if confirmed and near > max(_similarity(read(a, b), known[family]) for a, b in lines):
                    wrapped.append((-near, lines[-1][1] - lines[0][0], lines[0][0], family, float(chances.sum())))
            for near, size, a, family, score in sorted(wrapped):  # the closest first, then the shortest
                doc = int(block.text_of(np.array([a]))[0])
                a -= int(block.bounds[doc])
                met = [n for n in found[doc] if n["start"] < a + size and a < n["stop"]]
                if not any(n["confirmed"] and n["family"] == family for n in met):
                    found[doc] = [n for n in found[doc] if n["confirmed"] or n not in met]
                    found[doc].append({"start": a, "stop": a + size, "family": family, "score": score, "similarity": -near,
                                       "confirmed": True})
            found = [sorted(notices, key=lambda n: n["start"]) for notices in found]
            sure = [[n for n in notices if n["confirmed"]] for notices in found]
            best = [max(s, key=lambda n: n["score"])["family"] if s else "unknown" if n else None for s, n in zip(sure, found)]
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:-1], pa.array(found, pa.list_(notice)), pa.array(best, pa.string()),
                 pa.array([len({n["family"] for n in s}) for s in sure], pa.int32())],
                names=[*columns, "notices", "licence", "n_families"])

    return source.mapInArrow(run, kept + "notices array<struct<start:long,stop:long,family:string,score:double,"
                                         "similarity:double,confirmed:boolean>>, licence string, n_families int")


def ordinary_lines(docs: DataFrame, text: str = "text", limit: int = ORDINARY_LINES) -> list[str]:
    """One line of up to ``limit`` different documents, chosen by hash.

    Only about twice as many rows as needed are passed on to be ordered, however large the table is.
    """
    rows = docs.select(F.col(text).cast("string").alias("t")).where("t is not null").withColumn("h", F.xxhash64("t"))
    lines = F.split("t", "\n")
    line = F.element_at(lines, (F.pmod(F.col("h"), F.size(lines)) + 1).cast("int"))
    share = min(1.0, 2 * limit / max(1, docs.count()))
    near = rows.where(F.pmod("h", F.lit(1 << 30)) < share * (1 << 30))
    sample = near.groupBy("h").agg(F.min(F.substring(line, 1, 2000)).alias("line")).orderBy("h").limit(limit)
    return [r["line"] for r in sample.collect()]


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return scan_notices(docs.select("doc_id", "text"), fit(ordinary_lines(docs)))
