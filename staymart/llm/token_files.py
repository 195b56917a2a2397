"""Token ids of texts in packed binary files, for training runs to read.

Documents are written in ascending order of their ids, each closed by an end
token. A file holds 64-bit words, each with a selector in its top four bits and
as many token ids below it as fit at the selector's width; an id too wide for
every width has a word of its own. Ids are packed in blocks, whose first words
are listed at the end of the file, so that any part can be read on its own and
decoded with array operations.

A file, all numbers little-endian: the words; for each document its id (int64)
and its number of tokens; for each block its first word; then FOOTER numbers:
the format's mark, documents, documents without id (which come first), tokens,
blocks and words.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from itertools import chain, islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staymart import storage
from staymart.llm import batches

#: Selector s packs PACKED[s][0] ids of PACKED[s][1] bits each.
PACKED = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20)]
ESCAPE = 15  # one id of up to 60 bits
#: The narrowest selector's number for every id below the widest ids' bound, which stands last.
NARROWEST = np.searchsorted([1 << bits for _, bits in PACKED], np.arange((1 << PACKED[-1][1]) + 1), "right").astype(np.uint8)
COUNTS = np.array([count for count, _ in PACKED] + [0] * (ESCAPE - len(PACKED)) + [1])
BLOCK = 1024
SLAB = 512  # blocks decoded at a time
FOOTER = 6
MARK = 0x315344494B4F54  # "TOKIDS1"

SHARD_CHARACTERS = 1 << 26
CACHED_WORDS = 800_000
#: White space as byte-level vocabularies see it.
SPACE = "".join(map(chr, [0x20, *range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: Such vocabularies never join a token across the bounds of these pieces.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
BYTE_SPACE = chr(0x120)  # how byte-level vocabularies write a space
_encoders: dict[str, TextEncoder] = {}

FILES = "shard int, file string, documents long, tokens long"


# ---------------------------------------------------------------- packing


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids as 64-bit words, and the first word of each block of BLOCK ids."""
    blocks, most = -(-len(ids) // BLOCK), PACKED[0][0]
    grid = np.zeros((blocks, BLOCK + most), np.uint64)
    held = np.zeros(blocks * BLOCK, np.uint64)
    held[: len(ids)] = ids
    grid[:, :BLOCK] = held.reshape(blocks, BLOCK)
    # For each place and power of two, the widest of as many ids from there on.
    widest = {1: NARROWEST[np.minimum(grid, np.uint64(len(NARROWEST) - 1))]}
    for size in (1, 2, 4, 8, 16):
        widest[2 * size] = np.maximum(widest[size][:, :-size], widest[size][:, size:])
    choice = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    for selector in reversed(range(len(PACKED))):
        count = PACKED[selector][0]
        size = 1 << count.bit_length() - 1
        run = np.maximum(widest[size][:, :BLOCK], widest[size][:, count - size : count - size + BLOCK])
        np.copyto(choice, np.uint8(selector), where=run <= selector)
    # Every block moves on by the ids of its next word, all blocks at once.
    step, place, steps = np.arange(blocks), np.zeros(blocks, np.int64), []
    ends = np.minimum(len(ids) - step * BLOCK, BLOCK)
    while len(step):
        steps.append((step, place))
        place = place + COUNTS[choice[step, place]]
        step, place = step[place < ends[step]], place[place < ends[step]]
    of_block = np.concatenate([b for b, _ in steps]) if steps else np.zeros(0, np.int64)
    order = np.argsort(of_block, kind="stable")
    of_block = of_block[order]
    begin = np.concatenate([p for _, p in steps])[order] if steps else of_block
    selectors = choice[of_block, begin]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        count, bits = PACKED[selector] if selector != ESCAPE else (1, 60)
        at = np.flatnonzero(selectors == selector)
        place, packed = (of_block * grid.shape[1] + begin)[at], words[at]
        for k in range(count):
            packed |= grid.ravel()[place + k] << np.uint64(k * bits)
        words[at] = packed
    return words, np.searchsorted(of_block, np.arange(blocks))


def unpack(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids of whole blocks whose first words stand at ``first``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    of_block = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
    begin = before - before[first][of_block] if len(words) else before
    grid = np.zeros((len(first), BLOCK + PACKED[0][0]), np.uint32)
    for selector in np.unique(selectors):
        count, bits = PACKED[selector] if selector != ESCAPE else (1, 60)
        at, low = np.flatnonzero(selectors == selector), np.uint64((1 << bits) - 1)
        for k in range(count):
            grid[of_block[at], begin[at] + k] = words[at] >> np.uint64(k * bits) & low
    return grid[:, :BLOCK].reshape(-1)[:size]


# --------------------------------------------------------------- encoding


class Places(dict):
    """A number for every piece, given out in the order of their first use."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


def uneven(piece: str) -> bool:
    """Whether white space stands at an end of a piece cut before a space or
    around a line feed, which says that the cut may part a token."""
    return piece != "\n" and (piece == "" or piece[-1] in SPACE or piece[0] in SPACE[1:] or piece[0] == " " and piece[1] in SPACE)


class TextEncoder:
    """Ids of texts by a tokenizer's definition, remembering words it has met.

    A text's ids are those of the tokenizers library. Byte-level vocabularies
    without a normaliser treat the words of a text alone, so each distinct word
    is encoded once; texts that hold a special token, and all texts of other
    vocabularies, are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        how = json.loads(definition)
        before = how.get("pre_tokenizer") or {}
        self.by_word = not how.get("normalizer") and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token[:1] == BYTE_SPACE]] = True
        self.places = Places()
        self.ids, self.ends, self.uneven = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, bool)

    @classmethod
    def of(cls, definition: str) -> TextEncoder:
        """The worker's own encoder for a definition, made on first use."""
        name = hashlib.sha256(definition.encode()).hexdigest()
        if name not in _encoders:
            _encoders[name] = cls(definition)
        return _encoders[name]

    def _forget_after(self, most: int) -> None:
        """Keep the pieces met first, common ones among them."""
        if len(self.places) > most:
            for _ in range(len(self.places) - most):
                self.places.popitem()
            self.ids, self.ends, self.uneven = self.ids[: self.ends[most]], self.ends[: most + 1], self.uneven[:most]

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(one.ids, np.uint32) for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of new pieces. Words after a space are encoded as one
        text, in which only their first tokens begin with a space."""
        odd = np.fromiter(map(uneven, new), bool, len(new))
        plain = np.fromiter((piece[:1] == " " for piece in new), bool, len(new)) & ~odd
        words = self._whole(["".join(piece for piece, is_plain in zip(new, plain.tolist(), strict=True) if is_plain)])[0]
        others = self._whole([piece for piece, is_plain in zip(new, plain.tolist(), strict=True) if not is_plain])
        begins = np.flatnonzero(self.after_space[words])
        sizes = np.zeros(len(new), np.int64)
        sizes[plain], sizes[~plain] = np.diff(np.append(begins, len(words))), [len(part) for part in others]
        ids, of_plain = np.zeros(sizes.sum(), np.uint32), np.repeat(plain, sizes)
        ids[of_plain], ids[~of_plain] = words, np.concatenate([np.zeros(0, np.uint32), *others])
        self.ids, self.uneven = np.concatenate([self.ids, ids]), np.concatenate([self.uneven, odd])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _places(self, split: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' pieces, and the bounds of texts among them."""
        bounds = np.append(0, np.cumsum([len(part) for part in split]))
        known = len(self.places)
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, bounds[-1])
        if len(self.places) > known:
            self._learn(list(islice(reversed(self.places), len(self.places) - known))[::-1])
        return at, bounds

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, and how many each text has."""
        self._forget_after(CACHED_WORDS)
        whole = [not self.by_word or "\0" in text or any(token in text for token in self.special) for text in texts]
        at, bounds = self._places([[] if alone else text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") for text, alone in zip(texts, whole, strict=True)])
        again = np.unique(np.searchsorted(bounds, np.flatnonzero(self.uneven[at]), "right") - 1)
        if len(again):
            found, ends = self._places([PIECE.findall(texts[i]) for i in again])
            parts = np.split(at, bounds[1:-1])
            for i, part in zip(again.tolist(), np.split(found, ends[1:-1]), strict=True):
                parts[i] = part
            at, bounds = np.concatenate(parts), np.append(0, np.cumsum([len(part) for part in parts]))
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[at] - ends[:-1], sizes)]
        if any(whole):
            parts = np.split(ids, ends[bounds[1:-1]])
            alone = [i for i, is_whole in enumerate(whole) if is_whole]
            for i, part in zip(alone, self._whole([texts[i] for i in alone]), strict=True):
                parts[i] = part
            return np.concatenate(parts), np.array([len(part) for part in parts])
        return ids, np.diff(ends[bounds])


# ------------------------------------------------------------------ files


class Shard:
    """A file being written. Only whole blocks are packed before the end."""

    def __init__(self, out: BinaryIO) -> None:
        self.out, self.held = out, np.zeros(0, np.uint32)
        self.documents: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.first: list[np.ndarray] = []
        self.tokens = self.words = self.without_id = 0

    def add(self, documents: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.without_id += documents.null_count
        self.documents.append(documents.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False))
        self.sizes.append(sizes)
        self.tokens += len(ids)
        self.held = np.concatenate([self.held, ids])
        self._write(len(self.held) // BLOCK * BLOCK)

    def _write(self, size: int) -> None:
        words, first = pack(self.held[:size])
        self.out.write(words.astype("<u8").tobytes())
        self.first.append(first + self.words)
        self.words += len(words)
        self.held = self.held[size:]

    def close(self) -> int:
        """Write what is left and the index; return the number of documents."""
        self._write(len(self.held))
        documents, sizes, first = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (self.documents, self.sizes, self.first))
        footer = [MARK, len(documents), self.without_id, self.tokens, len(first), self.words]
        self.out.write(np.concatenate([documents, sizes, first, footer]).astype("<i8").tobytes())
        return len(documents)


def read_shard(file: pa.NativeFile) -> Iterator[tuple[list[int | None], list[int], list[bytes]]]:
    """Documents of a file in groups: ids, places among the file's tokens, and
    tokens as little-endian unsigned 32-bit numbers."""
    size = file.size()
    mark, n, without_id, tokens, blocks, words = np.frombuffer(file.read_at(8 * FOOTER, size - 8 * FOOTER), "<i8").tolist()
    if mark != MARK:
        raise ValueError("not a file of token ids")
    index = np.frombuffer(file.read_at(8 * (2 * n + blocks), 8 * words), "<i8")
    documents, first = [None] * without_id + index[without_id:n].tolist(), np.append(index[2 * n :], words)
    ends = np.cumsum(index[n : 2 * n])
    begins = ends - index[n : 2 * n]
    done, held = 0, []
    for block in range(0, blocks, SLAB):
        upto = min(block + SLAB, blocks)
        packed = np.frombuffer(file.read_at(8 * int(first[upto] - first[block]), 8 * int(first[block])), "<u8")
        ids = unpack(packed, first[block:upto] - first[block], min(upto * BLOCK, tokens) - block * BLOCK)
        whole = int(np.searchsorted(ends, block * BLOCK + len(ids), "right"))
        held.append(ids.astype("<u4").tobytes())
        if whole > done:
            data, start = b"".join(held), int(begins[done])
            parts = [data[4 * (a - start) : 4 * (b - start)] for a, b in zip(begins[done:whole].tolist(), ends[done:whole].tolist(), strict=True)]
            yield documents[done:whole], begins[done:whole].tolist(), parts
            held, done = [data[4 * (int(ends[whole - 1]) - start) :]], whole


def write_tokens(docs: DataFrame, definition: str, folder: str, end: int, shard_characters: int = SHARD_CHARACTERS) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``, and return the
    list of files: shard, file, documents and tokens.

    ``definition`` is the content of a tokenizers file, and ``end`` the id that
    closes every document. Files follow one another in ascending order of
    doc_id, documents without id first; documents with equal ids stand together
    in any order. A null or empty text has its end alone. Every attempt of a task
    writes a file with a name of its own, and only finished ones are listed, so a
    lost executor leaves no gap and no repeat. ``folder`` is a path or an address
    that Arrow can open and all executors share.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-total // shard_characters))

    def write(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = TextEncoder.of(shared.value), TaskContext.get().partitionId()
        name = f"{folder}/tokens-{number:06d}-{uuid.uuid4().hex}.bin"
        system, path = FileSystem.from_uri(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path) as out:
            shard = Shard(out)
            for batch in arrow:
                for begin, texts in batches.chunks(batch.column(1).to_pylist()):
                    ids, sizes = encoder.encode(texts)
                    ids = np.insert(ids, np.cumsum(sizes), end)
                    shard.add(batch.column(0).slice(begin, len(texts)), ids, sizes + 1)
            documents = shard.close()
        values = [[number], [name], [documents], [shard.tokens]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, values, [pa.int32(), pa.string(), pa.int64(), pa.int64()])), names=["shard", "file", "documents", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange(int(shards), "doc_id").sortWithinPartitions("doc_id")
    return storage.store(ordered.mapInArrow(write, FILES))


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document in ``files``, a list as ``write_tokens`` returns it: doc_id,
    start (tokens of all documents before it), n_tokens, and ids as little-endian
    unsigned 32-bit numbers."""
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.where("documents > 0").select("file", before.alias("before"))

    def read(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in (row for batch in arrow for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)):
            system, path = FileSystem.from_uri(name)
            with system.open_input_file(path) as file:
                for documents, begins, ids in read_shard(file):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(documents, pa.int64()), pa.array([start + b for b in begins], pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
