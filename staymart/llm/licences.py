"""Licence texts and notices in documents, by the Dice coefficient of word pairs.

A template and a passage are compared as multisets of neighbouring words, in
lower case and without punctuation. A text is scanned once for pairs that occur
in any template. A template whose size rules out the threshold, given how many
of its pairs a stretch of the text holds, is not compared there.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from staymart.llm import batches
from staymart.llm.licence_texts import TEXTS

#: Common short notices by the licence's short public identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC0-1.0": "Released under CC0 1.0 Universal public domain dedication",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
}
TEMPLATES = [*NOTICES.items(), *TEXTS]
LEAST_DICE = 0.85


@dataclass
class Templates:
    names: list[str]
    pairs: list[Counter]
    known: np.ndarray  # all templates' pairs, sorted


def _pairs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return batches.run_hashes(batches.split_words([t.lower() for t in texts]), 2)


def prepare(notices: list[tuple[str, str]]) -> Templates:
    """Names and wordings as templates; those without a word are left out."""
    pairs, bounds = _pairs([text for _, text in notices])
    counted = [Counter(pairs[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    kept = [(name, c) for (name, _), c in zip(notices, counted, strict=True) if c]
    return Templates([name for name, _ in kept], [c for _, c in kept], np.unique(pairs))


def _best_passages(at: np.ndarray, pairs: list[int], templates: Templates, least: float) -> list[tuple[float, int, int, int]]:
    """Passages (Dice, first pair, end, template) that reach the threshold and
    do not overlap, the most alike first. ``at`` are the places of known pairs."""
    found = []
    for number, template in enumerate(templates.pairs):
        size = template.total()
        own = [i for i, pair in enumerate(pairs) if pair in template]
        fewest, longest = int(np.ceil(size * least / (2 - least) - 1e-9)), size * (2 - least) / least
        for k in range(len(own) - fewest + 1):
            if at[own[k + fewest - 1]] - at[own[k]] >= longest:
                continue
            seen: Counter = Counter()
            shared = 0
            for i in own[k:]:
                length = int(at[i] - at[own[k]]) + 1
                if length > longest:
                    break
                seen[pairs[i]] += 1
                shared += seen[pairs[i]] <= template[pairs[i]]
                if 2 * shared >= least * (length + size):
                    found.append((2 * shared / (length + size), int(at[own[k]]), int(at[i]) + 1, number))
    chosen: list[tuple[float, int, int, int]] = []
    for passage in sorted(found, key=lambda p: (-p[0], p[1] - p[2], p[1], p[3])):
        if all(passage[2] <= c[1] or c[2] <= passage[1] for c in chosen):
            chosen.append(passage)
    return chosen


def find_licences(docs: DataFrame, keep: list[str], notices: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE, text: str = "text") -> DataFrame:
    """Columns ``keep`` with the notices found in each row's whole text:
    licence (the most alike; of equal ones the longest, then the first), dice,
    licences (all names, sorted) and n_notices.

    ``notices`` are pairs of a licence's name and one of its wordings: by default
    whole licence texts, file headers and short notices.

    Texts that are null, empty or hold no notice have a null licence, a dice of
    0 and no names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prepare(notices))

    def work(texts: list[str]) -> list:
        templates = shared.value
        pairs, bounds = _pairs(texts)
        place = np.minimum(np.searchsorted(templates.known, pairs), max(len(templates.known) - 1, 0))
        hits = np.flatnonzero(templates.known[place] == pairs) if len(templates.known) else np.zeros(0, np.int64)
        ends = np.searchsorted(hits, bounds)
        found = [_best_passages(hits[a:b], pairs[hits[a:b]].tolist(), templates, least) if b > a else [] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        names = [sorted({templates.names[p[3]] for p in passages}) for passages in found]
        best = [templates.names[p[0][3]] if p else None for p in found]
        return [best, [p[0][0] if p else 0.0 for p in found], names, [len(p) for p in found]]

    fields = [StructField("licence", StringType()), StructField("dice", DoubleType()), StructField("licences", ArrayType(StringType())), StructField("n_notices", LongType())]
    return batches.map_texts(docs, keep, text, fields, work)
