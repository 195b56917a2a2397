"""Packed token files: exact round trips, and ids equal to the library's own."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from staymart import storage
from staymart.llm import jobs, token_files

ODD = ["a", "Word", "'s", "'S", "1", "!", ".", "|", "###", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x00", "\x1c", "\x85", " ", " ", "　", "​", "᠎", "é", "日本", "²", "<|endoftext|>", "\U0001f600"]


@pytest.fixture(scope="module")
def definition():
    with open(jobs.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 1025, 10_000])
@pytest.mark.parametrize("most", [1, 2, 300, 50_257, 2**32 - 1])
def test_packed_ids_come_back(size, most):
    chance = np.random.default_rng(size + most)
    ids = (chance.integers(0, most, size, endpoint=True) >> chance.integers(0, 20, size)).astype(np.uint32)
    words, first = token_files.pack(ids)
    assert (token_files.unpack(words, first, size) == ids).all()
    assert len(first) == -(-size // token_files.BLOCK)


def test_small_ids_share_words():
    words, _ = token_files.pack(np.ones(1020, np.uint32))
    assert len(words) == 17


def test_ids_of_words_equal_ids_of_texts(definition, monkeypatch):
    """Texts are put together from made-up odd pieces; few words are remembered."""
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    chance = random.Random(1)
    texts = ["".join(chance.choice(ODD) for _ in range(chance.randint(0, 12))) for _ in range(20_000)]
    encoder = token_files.TextEncoder(definition)
    parts = [encoder.encode(texts[i : i + 1000]) for i in range(0, len(texts), 1000)]
    ids, sizes = (np.concatenate(part) for part in zip(*parts, strict=True))
    ends = np.cumsum(sizes)
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [ids[end - size : end].tolist() for end, size in zip(ends, sizes, strict=True)] == [one.ids for one in whole]


def test_files_hold_documents_in_order(spark, definition):
    chance = random.Random(2)
    texts = [None, "", "long " * 30_000, *("".join(chance.choice(ODD) for _ in range(chance.randint(0, 40))) for _ in range(500))]
    rows = [(i * 7 % 1009, text, "x") for i, text in enumerate(texts)] + [(None, "no id", "x"), (5000, "twice", "x"), (5000, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    files = token_files.write_tokens(docs, definition, storage.run_folder(spark, "token-test"), end=2, shard_characters=20_000)
    got = token_files.read_tokens(files).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(definition), 0
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0))
    assert len(got) == len(rows) and files.count() > 8
    for row, (doc_id, text, _) in zip(got, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"], bytes(row["ids"])) == (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = token_files.write_tokens(docs.limit(0), definition, storage.run_folder(spark, "token-test"), end=2)
    assert token_files.read_tokens(empty).count() == 0


def test_query_of_sample_documents(spark, sf0001, definition):
    rows = jobs.document_tokens(spark, sf0001).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_str(definition), 0
    for row, doc in zip(rows, jobs.read(spark, sf0001, "documents").orderBy("doc_id").collect(), strict=True):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
