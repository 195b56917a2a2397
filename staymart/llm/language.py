"""Language identification by multinomial naive Bayes over character n-grams.

Texts are lower-cased, every character that is no letter becomes a space, and
all runs of one to four characters with a letter in them are hashed to a fixed
number of buckets. Training counts buckets per language over all given texts;
the only thing that reaches the driver is that table, whose size is languages
times buckets. Scoring sums each language's log-probabilities over a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from staymart.llm import batches

BUCKET_BITS = 15
LONGEST_GRAM = 4
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages in order, and one row of log-probabilities per language."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray


def _gram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each length, the bucket of the n-gram at every character, where the
    last bucket plus one stands for "none"; the texts' bounds; letters."""
    codes, bounds = batches.code_points([t.lower() for t in texts])
    letters = batches.character_table(str.isalpha)[codes]
    hashes = np.where(letters, batches.character_hashes()[codes], np.uint64(1))
    text_end = np.zeros(len(codes), bool)
    text_end[bounds[1:] - 1] = True
    grams, total, some, over = [], np.zeros(len(codes), np.uint64), np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    for length in range(1, LONGEST_GRAM + 1):
        shift = length - 1
        total = total * batches.BASE
        total[: len(codes) - shift] += hashes[shift:]
        some[: len(codes) - shift] |= letters[shift:]
        if shift:  # a gram must not run from one text into the next
            over[: len(codes) - shift] |= text_end[shift - 1 : -1]
            over[len(codes) - shift :] = True
        bucket = ((total * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        bucket[~some | over] = 1 << BUCKET_BITS
        grams.append(bucket)
    return grams, bounds, letters


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count n-grams per language over all rows whose text and language are set."""
    size = (1 << BUCKET_BITS) + 1
    rows = docs.where(docs[text].isNotNull() & docs[language].isNotNull())
    rows = rows.select(rows[text].alias("text"), rows[language].alias("lang"))

    def count(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in arrow:
            named = batch.column(1).to_pylist()
            for begin, texts in batches.chunks(batch.column(0).to_pylist()):
                names = named[begin : begin + len(texts)]
                found = sorted(set(names))
                grams, bounds, _ = _gram_buckets(texts)
                place = np.repeat([found.index(x) * size for x in names], np.diff(bounds))
                counts = sum(np.bincount(place + g, minlength=size * len(found)) for g in grams)
                for i, name in enumerate(found):
                    one = totals.setdefault(name, np.zeros(size + 1, np.int64))
                    one[:size] += counts[i * size : (i + 1) * size]
                    one[size] += names.count(name)
        for name, one in totals.items():
            one[size - 1] = 0
            where = np.flatnonzero(one)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(where)), pa.array(where), pa.array(one[where])], names=["lang", "bucket", "n"])

    counted = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted.column("lang").to_pylist()))
    table = np.zeros((len(languages), size + 1))
    place = {name: i for i, name in enumerate(languages)}
    table[[place[x] for x in counted.column("lang").to_pylist()], counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    smoothed = table[:, : size - 1] + 0.5
    probability = np.zeros((len(languages), size))
    probability[:, :-1] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    prior = table[:, size] + 1.0
    return LanguageModel(languages, np.log(prior / prior.sum()), probability)


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with lang_pred and score for the whole text of each row.

    The score is the posterior probability of the predicted language; of equal
    ones the first in alphabetical order is taken. A text that is null, empty
    or without a letter gives ``und`` and score 0, as does every text when the
    model saw no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str]) -> list:
        m = shared.value
        grams, bounds, letters = _gram_buckets(texts)
        if not m.languages:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        totals = np.tile(m.log_prior, (len(texts), 1))
        for i, row in enumerate(m.log_probability):
            for gram in grams:
                totals[:, i] += np.add.reduceat(row[gram], bounds[:-1])
        totals -= totals.max(axis=1, keepdims=True)
        best = totals.argmax(axis=1)
        lettered = np.logical_or.reduceat(letters, bounds[:-1])
        names = [m.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
        return [names, np.where(lettered, 1 / np.exp(totals).sum(axis=1), 0.0)]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return batches.map_texts(docs, keep, text, fields, work)
