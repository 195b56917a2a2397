"""Whole batches of texts as numpy arrays: code points, words and hashes.

Tasks that read texts work on chunks of about a million characters, so their
memory does not depend on how many rows an Arrow batch holds. One text is
never split: a text longer than a chunk is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

CHUNK_CHARACTERS = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, and 5 modulo 8
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def chunks(texts: list[str | None], size: int = CHUNK_CHARACTERS) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of at most ``size`` characters, or one longer text, with
    the position of their first text. A null text counts as empty."""
    begin, held, total = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if held and total + len(text) > size:
            yield begin, held
            begin, held, total = i, [], 0
        held.append(text)
        total += len(text) + 1
    if held:
        yield begin, held


@lru_cache(maxsize=None)
def character_table(test: Callable[[str], bool]) -> np.ndarray:
    """For every code point, whether it passes a test of one character."""
    return np.fromiter(map(test, map(chr, range(0x110000))), bool, 0x110000)


@lru_cache(maxsize=1)
def character_hashes() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64) * BASE)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: np.uint64, size: int) -> np.ndarray:
    """The first ``size`` powers of an odd number, modulo 2**64."""
    return _powers(int(base), 1 << max(21, int(size).bit_length()))[:size]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points, each text followed by one space, and the
    position where each text begins (with the total length last)."""
    joined = " ".join(texts) + " "
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=bounds[1:])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), bounds


@dataclass
class Words:
    """The words of several texts. Those of text i stand at bounds[i]:bounds[i + 1]."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: list[str], inside: Callable[[str], bool] = str.isalnum) -> Words:
    """Maximal runs of characters that pass ``inside``, hashed to 64 bits.

    A hash depends on the word's characters only, not on where it stands.
    ``inside`` must reject the space, which separates texts.
    """
    codes, offsets = code_points(texts)
    within = np.zeros(len(codes) + 2, np.int8)
    within[1:-1] = character_table(inside)[codes]
    edges = np.diff(within)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(character_hashes()[codes] * powers(BASE, len(codes)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(codes))[starts])
    return Words(codes, starts, ends, hashes, np.searchsorted(starts, offsets))


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words within a text, and
    bounds as in ``Words``. A text with fewer words, but not none, has one run
    of all its words."""
    n, counts = len(words.hashes), np.diff(words.bounds)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers(BASE, n), out=sums[1:])
    runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    bounds = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=bounds[1:])
    starts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    ends = np.minimum(starts + length, np.repeat(words.bounds[1:], runs))
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, n + 1)[starts]), bounds


def sample_texts(docs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` distinct non-empty texts, picked by their hash.

    Rows are thinned out by hash while they are read, so that the final cut
    meets about as many rows as it keeps, whatever the size of ``docs``.
    """
    key = F.xxhash64("text")
    rows = docs.where(F.length("text") > 0).select("text")
    share = min(1.0, 1.2 * most / max(rows.count(), 1))
    last = min(int(share * 2.0**64) - 2**63, 2**63 - 1)
    return rows.where(key <= last).distinct().orderBy(key, "text").limit(most)


def most_common(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent tokens of (token, n), in order, and their counts: all
    those above the lowest power of two that leaves at most ``most`` of them."""
    power = F.floor(F.log2("n"))
    sizes = {row["power"]: row["count"] for row in counts.groupBy(power.alias("power")).count().collect()}
    least, total = 63, 0
    while least > 0 and total + sizes.get(least - 1, 0) <= most:
        least -= 1
        total += sizes.get(least, 0)
    rows = counts.where(power >= least).toArrow()
    tokens, n = rows.column("token").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    order = np.argsort(tokens)
    return tokens[order], n[order]


def map_texts(
    docs: DataFrame, keep: list[str], text: str, fields: list[StructField], work: Callable[[list[str]], list]
) -> DataFrame:
    """Columns ``keep`` of every row, with new columns computed from its text.

    ``work`` gets the texts of one chunk and returns one array or list for
    each of ``fields``. Kept columns pass through as Arrow arrays, so nulls and
    wide integers stay as they are; other columns are not read.
    """
    schema = StructType([docs.schema[c] for c in keep] + fields)
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in chunks(batch.column(len(keep)).to_pylist()):
                kept = [batch.column(i).slice(begin, len(texts)) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, work(texts), types)], names=schema.names)

    return docs.select(*(docs[c] for c in keep), docs[text].alias("_text")).mapInArrow(run, schema)
