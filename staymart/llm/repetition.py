"""Runs: stretches of a text in which a passage of words repeats over and over.

A run is a stretch with smallest period q, that is, words q apart are equal, which
holds its passage at least twice and which no neighbouring word extends. Texts
are cut into blocks of 4, 8, 16, ... words. For each block, one convolution
gives the squared differences between it and every stretch of a following
window; where they are zero, the block occurs again. The distance between the two
is a possible period, and the stretch is extended both ways as far as it holds.

Convolutions are number-theoretic transforms modulo PRIME, written as products
of matrices whose results stay exact in double precision. A sum that is zero
only modulo PRIME costs one extension and never gives a run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from staymart.llm import batches

PRIME = 65537
GENERATOR = 3
FIRST_BLOCK = 4
#: Of longer blocks only the first words are looked for; extension tests the rest.
MOST_WORDS = 16
BATCH_ROWS = 1 << 13


@dataclass
class Runs:
    """Runs of several texts, in order of text, start and period."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _residues(values: np.ndarray) -> np.ndarray:
    """Values modulo PRIME, between -PRIME / 2 and PRIME / 2."""
    return values - np.rint(values / PRIME) * PRIME


@lru_cache(maxsize=8)
def _transforms(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The matrices of the transform of ``size`` numbers and of its inverse."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.array([pow(root, k, PRIME) for k in range(size)], float)
    products = np.outer(np.arange(size), np.arange(size)) % size
    return _residues(powers[products]), _residues(_residues(powers[-products % size]) * pow(size, -1, PRIME))


def _occurrences(ids: np.ndarray, blocks: np.ndarray, windows: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and shifts at which the ``words`` ids from ``blocks`` on equal those
    from ``windows`` plus the shift on. A window is four times as long."""
    size = 4 * words
    forward, back = _transforms(size)
    rows, shifts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(blocks), BATCH_ROWS):
        block = ids[blocks[i : i + BATCH_ROWS, None] + np.arange(words)]
        window = ids[windows[i : i + BATCH_ROWS, None] + np.arange(size)]
        # The block's transform runs backwards, which turns the product into a correlation.
        both = _residues(window @ forward) * _residues(block @ forward[-np.arange(words) % size])
        products = _residues(both) @ back[:, : size - words + 1]
        squares = np.zeros((len(window), size + 1))
        np.cumsum(window**2, axis=1, out=squares[:, 1:])
        differences = (block**2).sum(axis=1)[:, None] + squares[:, words:] - squares[:, :-words] - 2 * _residues(products)
        row, shift = np.nonzero(_residues(differences) == 0)
        rows.append(row + i)
        shifts.append(shift)
    return np.concatenate(rows), np.concatenate(shifts)


class Stretches:
    """Names of all stretches of 1, 2, 4, ... words, equal for equal stretches."""

    def __init__(self, ids: np.ndarray, longest: int) -> None:
        self.names = [ids]
        for level in range(max(longest, 1).bit_length() - 1):
            left, width = self.names[-1], 1 << level
            if len(left) <= width:
                break
            self.names.append(np.unique(left[:-width] * np.int64(len(ids) + 1) + left[width:], return_inverse=True)[1])

    def agree(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from places a and b on, or before them, are equal."""
        total = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            names, width = self.names[level], 1 << level
            left, right = (a + total, b + total) if forward else (a - total - width, b - total - width)
            inside = (np.minimum(left, right) >= 0) & (np.maximum(left, right) < len(names))
            same = names[np.where(inside, left, 0)] == names[np.where(inside, right, 0)]
            total += np.where(inside & same, width, 0)
        return total


def _reach(ids: np.ndarray, most: int) -> np.ndarray:
    """For each place, how far the longest stretch from there with a period of at
    most ``most`` words goes."""
    reach = np.arange(len(ids))
    for period in range(1, min(most, len(ids) - 1) + 1):
        differs = np.where(ids[:-period] == ids[period:], len(ids) - period, np.arange(len(ids) - period))
        np.maximum(reach[:-period], np.minimum.accumulate(differs[::-1])[::-1] + period, out=reach[:-period])
    return reach


def _seeds(ids: np.ndarray, bounds: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of blocks and distances at which they occur again, such that every
    run is found at its period.

    A run without its last period is a stretch of at least max(q, least - q)
    words. Blocks of M words that begin M - 1 words apart have one inside any
    2M - 2 words, so those of M words serve the periods from 2M - 2 to 4M - 3,
    and the shortest blocks all smaller ones.

    A stretch that repeats a passage no longer than a block matches itself at
    every multiple of its period, so distances within it are left out: the run is
    found at that period already.
    """
    lengths = np.diff(bounds)
    padded = _residues(np.append(ids, np.full(4 * MOST_WORDS, ids.max(initial=0) + 1)).astype(float))
    size, reach = FIRST_BLOCK, np.zeros(0, np.int64)
    while True:
        nearest = 2 * size - 2 if size > FIRST_BLOCK else 1
        enough = lengths >= max(least, 2 * nearest)
        if not enough.any():
            return
        words = min(size, MOST_WORDS)
        number = np.where(enough, (lengths - nearest - words) // (size - 1) + 1, 0)
        blocks = np.repeat(bounds[:-1] - (np.cumsum(number) - number) * (size - 1), number) + np.arange(number.sum()) * (size - 1)
        end = np.repeat(bounds[1:], number)
        # A window holds 3 * words + 1 distances; longer blocks have several.
        windows = -(-(4 * size - 2 - nearest) // (3 * words + 1))
        distance = np.tile(nearest + np.arange(windows) * (3 * words + 1), len(blocks))
        blocks, end = np.repeat(blocks, windows), np.repeat(end, windows)
        near = blocks + distance + words <= end
        blocks, distance, end = blocks[near], distance[near], end[near]
        row, shift = _occurrences(padded, blocks, blocks + distance, words)
        shift += distance[row]
        inside = (blocks[row] + shift + words <= end[row]) & (shift <= 4 * size - 3)
        if size > FIRST_BLOCK and len(row) > len(blocks):
            if len(reach) == 0 or words > size // 2:
                reach = _reach(ids, words)
            inside &= blocks[row] + shift + words > reach[blocks[row]]
        yield blocks[row[inside]], shift[inside]
        size *= 2


def find_runs(ids: np.ndarray, bounds: np.ndarray, least: int = 12) -> Runs:
    """All runs of at least ``least`` words (6 or more) in texts whose words have
    the numbers ``ids``; those of text i stand at bounds[i]:bounds[i + 1]."""
    found = list(_seeds(ids, bounds, least))
    place, distance = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found, strict=True) if found else ((), ())))
    # Only texts with repeats are extended in. A word of its own parts them.
    repeating = np.unique(np.searchsorted(bounds, place, "right") - 1)
    sizes = np.diff(bounds)[repeating] + 1
    begins = np.cumsum(sizes) - sizes
    rest = np.arange(sizes.sum()) - np.repeat(begins, sizes)
    parting = rest == np.repeat(sizes - 1, sizes)
    held = ids[np.where(parting, 0, np.repeat(bounds[repeating], sizes) + rest)] if len(repeating) else ids[:0]
    held = np.unique(held, return_inverse=True)[1]
    held[parting] = held.max(initial=0) + 1 + np.arange(len(repeating))
    # Names stay below the number of words, so that two of them fit one number.
    stretches = Stretches(np.unique(held, return_inverse=True)[1], int(sizes.max(initial=0)))
    which = np.searchsorted(bounds, place, "right") - 1
    row = np.searchsorted(repeating, which)
    at = place - bounds[which] + begins[row]
    back, on = stretches.agree(at, at + distance, False), stretches.agree(at, at + distance, True)
    start, length = at - back - begins[row], back + on + distance
    whole = length >= np.maximum(least, 2 * distance)
    table = np.stack([which, start, length, distance])[:, whole]
    # A stretch found at several distances has the smallest as its period.
    table = table[:, np.lexsort(table[::-1])]
    first = np.ones(table.shape[1], bool)
    first[1:] = (table[:3, 1:] != table[:3, :-1]).any(axis=0)
    table = table[:, first]
    return Runs(*table[:, np.lexsort((table[3], table[1], table[0]))])


def split(texts: list[str]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Words between white space (space and control characters 9 to 13), their
    numbers, and the bounds of texts among them."""
    words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    bounds = np.append(0, np.cumsum([len(part) for part in words]))
    return words, np.fromiter((numbers[word] for part in words for word in part), np.int64, bounds[-1]), bounds


def collapse_runs(docs: DataFrame, keep: list[str], text: str = "text", least: int = 12) -> DataFrame:
    """Columns ``keep`` of every row, with ``runs`` and ``collapsed``.

    ``runs`` lists all runs of at least ``least`` words as (start, length,
    period), counted in words from 0, in order of start and period. ``collapsed``
    is the text with one space between words and without those that a run
    repeats: all its words after the first period. A null or empty text has no
    runs and is empty. Rows are worked on alone, whatever their number of copies.
    """
    run_type = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))
    arrow_run = to_arrow_type(run_type).value_type

    def work(texts: list[str]) -> list:
        words, ids, bounds = split(texts)
        runs = find_runs(ids, bounds, least)
        # Count the runs that repeat each word; texts follow one another.
        depth = np.zeros(len(ids) + 1, np.int64)
        begin = bounds[runs.text] + runs.start
        np.add.at(depth, begin + runs.period, 1)
        np.add.at(depth, begin + runs.length, -1)
        kept = np.cumsum(depth[:-1]) == 0
        collapsed = [b" ".join(part) for part in words]
        for i in np.unique(runs.text).tolist():
            collapsed[i] = b" ".join([word for word, is_kept in zip(words[i], kept[bounds[i] : bounds[i + 1]].tolist(), strict=True) if is_kept])
        offsets = np.searchsorted(runs.text, np.arange(len(texts) + 1)).astype(np.int32)
        listed = pa.StructArray.from_arrays([pa.array(part) for part in (runs.start, runs.length, runs.period)], fields=list(arrow_run))
        return [pa.ListArray.from_arrays(pa.array(offsets), listed), [part.decode("utf-8", "replace") for part in collapsed]]

    return batches.map_texts(docs, keep, text, [StructField("runs", run_type), StructField("collapsed", StringType())], work)
