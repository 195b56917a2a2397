"""Runs of repeated words against brute force."""

from __future__ import annotations

import hashlib
import random

from staymart.llm import jobs, repetition


def runs_of(words, least=12):
    """All runs by trying every period from every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return b" ".join(word for i, word in enumerate(words) if i not in repeated)


def made_up_texts():
    """Random words in which passages of random lengths are repeated."""
    chance = random.Random(3)
    texts = []
    for _ in range(800):
        size, words = chance.choice([1, 2, 3, 5, 40]), chance.randint(0, 300)
        text = [str(chance.randrange(size)) for _ in range(words)]
        for _ in range(chance.randint(0, 2) if words else 0):
            a = chance.randrange(words)
            period = chance.randint(1, max(1, (words - a) // 2))
            for i in range(a + period, chance.randint(a, words)):
                text[i] = text[i - period]
        texts.append(chance.choice([" ", "\t\n", "  "]).join(text))
    return texts


def test_runs_equal_brute_force():
    texts = made_up_texts()
    words, ids, bounds = repetition.split(texts)
    found = repetition.find_runs(ids, bounds)
    got = [[] for _ in texts]
    for text, *run in zip(found.text.tolist(), found.start.tolist(), found.length.tolist(), found.period.tolist(), strict=True):
        got[text].append(tuple(run))
    assert got == [runs_of(part) for part in words]
    assert sum(map(len, got)) > 500


def test_long_periods_and_one_word_for_ever():
    passage = " ".join(map(str, range(3000)))
    words, ids, bounds = repetition.split([f"before {passage} {passage} 0 after", "no " * 50_000, ""])
    found = repetition.find_runs(ids, bounds)
    assert list(zip(found.text.tolist(), found.start.tolist(), found.length.tolist(), found.period.tolist())) == [(0, 1, 6001, 3000), (1, 0, 50_000, 1)]


def test_query_columns_with_odd_rows(spark):
    texts = [None, "", " \t ", "one", "a b " * 10, "x y " * 12 + "end", "so " * 11, *made_up_texts()[:60]]
    table = spark.createDataFrame([(i, text, "extra") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {row["doc_id"]: row for row in jobs.repeated_passages(table).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs, row = runs_of(words), rows[i]
        best = max(runs, key=lambda run: (run[1], -run[0], -run[2])) if runs else (None, None, None)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(collapsed(words, runs)).hexdigest()
    assert jobs.repeated_passages(table.limit(0)).count() == 0
