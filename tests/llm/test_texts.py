"""Text operators on small, odd rows, against brute force or known answers.

All texts, insults and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staymart.llm import batches, contamination, jobs, language, language_model, licence_texts, licences, mixing, secret_scan, text_duplicates, token_counts, toxicity

SCHEMA = "doc_id long, text string, score string, class_id string, words string"
ODD = [(1, None), (2, ""), (3, "  \n"), (4, "!!! ..."), (5, "one"), (5, "one"), (None, "no id"), (6, "déjà vu 東京 😀 " * 3000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows and clashing column names."""
    return spark.createDataFrame([(*row, "s", "c", "w") for row in ODD], SCHEMA)


def invented_words(seed: int, n: int, syllables: str = "ka lo mi ne ru sa to vi") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(n)]


def test_word_hashes_depend_on_the_word_alone():
    a, b = batches.split_words(["one two", "", "two  three-one"]), batches.split_words(["three", "one"])
    assert a.bounds.tolist() == [0, 2, 2, 5]
    assert a.hashes[0] == a.hashes[4] == b.hashes[1] and a.hashes[3] == b.hashes[0] and a.hashes[1] == a.hashes[2]
    assert len(set(a.hashes.tolist())) == 3


def test_toxicity_learns_from_held_in_texts_and_sees_one_insult_in_a_long_text(spark, odd):
    texts = [invented_words(i, 60) for i in range(300)]
    for i, text in enumerate(texts):
        if i % 3 == 0:
            text[i % 60] = ("blockhead", "nitwit", "dunderhead")[i // 3 % 3]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (999, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model, ["doc_id"]).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 3 == 0) for i in range(200, 300)]) > 0.95
    long = spark.createDataFrame([(1, " ".join(invented_words(1, 5000) + ["nitwit"] + invented_words(2, 5000)))], "doc_id long, text string")
    assert toxicity.score(long, model, ["doc_id"]).first()["score"] > 0.7
    rows = toxicity.score(odd, model, ["doc_id"]).collect()
    assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.score(odd, toxicity.train(docs, labels.limit(0)), ["doc_id"]).agg(F.max("score")).first()[0] < 0.01
    assert toxicity.score(odd.limit(0), model, ["doc_id"]).count() == 0


def test_languages_are_told_apart(spark, odd):
    sounds = {"xx": "ka lo mi ne ru", "yy": "scht grim pfau zorn", "zz": "eau oux ille ette"}
    rows = [(i, " ".join(invented_words(i, 20, sounds[lang])), lang) for i in range(120) for lang in sounds]
    docs = spark.createDataFrame([*rows, (7, None, "xx"), (8, "lo", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 80"))
    found = language.predict(docs.where("doc_id >= 80"), model, ["doc_id", "lang"])
    assert found.where("lang <> lang_pred").count() == 0
    odd_rows = [(r["lang_pred"], r["score"]) for r in language.predict(odd, model, ["doc_id"]).collect()]
    assert [name == "und" for name, _ in odd_rows] == [True] * 4 + [False] * 4
    assert all(0 <= score <= 1 for _, score in odd_rows)
    assert {r["lang_pred"] for r in language.predict(odd, language.train(docs.limit(0)), ["doc_id"]).collect()} == {"und"}


def test_token_counts_equal_greedy_matching(spark, odd):
    rng = random.Random(4)
    pieces = {bytes([c]) for c in b" abc"} | {"".join(rng.choices(" abc", k=rng.randint(2, 5))).encode() for _ in range(60)}
    counter = token_counts.PieceCounter(pieces)
    for _ in range(500):
        word = b" " + "".join(rng.choices("abc", k=rng.randint(1, 30))).encode()
        at = greedy = 0
        while at < len(word):
            at += max(n for n in range(1, 6) if word[at : at + n] in pieces and at + n <= len(word))
            greedy += 1
        assert counter.count(word) == greedy
    assert counter.count(b" abx") == 1
    rows = token_counts.count_tokens(odd, pieces, ["doc_id"]).collect()
    assert [(r["n_words"], r["n_tokens"]) for r in rows[:3]] == [(0, 0)] * 3 and rows[4]["n_words"] == 1


def test_base_secrets_equal_regular_expressions(spark, odd):
    texts = ['x token = "abcdef12" y', "PASSWORD: short", "api-key api_key=abc_DEF/99==", "é😀 AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "secret: token: abcdefgh", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, ratios).orderBy("doc_id").collect()
    pattern = re.compile(secret_scan.ASSIGNMENT, re.A)
    for text, row in zip(texts, found, strict=True):
        wanted = [(m.start(), 0, m.end(), "assign") for m in pattern.finditer(text or "") if len(m[2]) >= 6]
        wanted += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        wanted += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [tuple(s) for s in row["base_spans"]] == sorted(wanted)
        assert {tuple(s) for s in row["base_spans"]} <= {tuple(s) for s in row["spans"]}
    assert secret_scan.find_secrets(odd, ratios).where("size(spans) > 0").count() == 0


def test_random_strings_are_secrets_and_names_are_not(spark):
    words = [" ".join(invented_words(i, 200)) for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id int, text string")
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    texts = ["see Zq8vT1xKp0LmW4yR7nBc3JdH ok", "kalomineru_satovikalo_mineru", "-" * 40]
    rows = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), ratios)
    listed = rows.select(secret_scan.listed(F.col("spans")), secret_scan.redact(F.col("text"), F.col("spans"))).collect()
    assert [tuple(r) for r in listed] == [("random:4:28", "see [secret] ok"), ("", texts[1]), ("", texts[2])]


def test_contamination_equals_brute_force(spark, odd):
    passage = invented_words(9, 30)
    texts = [" ".join(invented_words(1, 40) + passage[5:20] + invented_words(2, 9)), " ".join(passage[:9]), " ".join(passage).upper(), "Tiny! item", "an item", None]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, "tiny item"), (3, None), (4, " ".join(passage[4:16]))], "item_id long, text string")
    rows = contamination.find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), benchmark).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == [(64, 15, ["1", "4"]), (9, 0, []), (30, 30, ["1", "4"]), (2, 2, ["2"]), (2, 0, []), (0, 0, [])]
    assert contamination.find_contamination(odd, benchmark).count() == len(ODD)
    assert contamination.find_contamination(odd, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.remove_contaminated(odd, benchmark).count() == len(ODD)


def test_near_copies_form_classes(spark, odd):
    base = invented_words(3, 200)
    edited = lambda *at: " ".join("edit" if i in at else w for i, w in enumerate(base))
    texts = [edited(), edited(50), edited(90), edited(), edited(*range(0, 200, 9)), "*** !", "*** !", "", "", None, "one two", "One, two!"]
    found = text_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r["class_id"] for r in found] == [0, 0, 0, 0, 4, 5, 5, 7, 8, 9, 10, 10]
    assert [r["class_size"] for r in found] == [4, 4, 4, 4, 1, 2, 2, 1, 1, 1, 2, 2]
    assert text_duplicates.near_duplicates(odd).where("not kept").count() == 0
    assert text_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_near_copies_meet_among_many_texts_on_one_form(spark):
    form = " ".join(invented_words(4, 200))
    tail = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    texts = [f"{form} {tail(i, 26)}" for i in range(600)]
    # Two texts with less of their own are alike to just over 80 %; they come last in the order of text keys.
    late = [t for t in (f"{form} {tail(f'late{i}', 24)}" for i in range(1000)) if hashlib.md5(t.encode()).hexdigest() > "fe"]
    texts += late[:2]
    found = text_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert [(r["doc_id"], r["class_id"]) for r in found.where("class_size > 1").orderBy("doc_id").collect()] == [(600, 600), (601, 600)]


def test_a_text_is_compared_with_all_texts_of_a_key_at_once(monkeypatch):
    monkeypatch.setattr(text_duplicates, "TABLE_CELLS", 2_000)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 60, np.uint64)
    texts = [rng.permutation(np.append(base[rng.random(60) < 0.93], rng.integers(0, 1 << 63, rng.integers(0, 9), np.uint64))) for _ in range(40)]
    tables = text_duplicates.run_tables([*texts, rng.integers(0, 1 << 63, 5_000, np.uint64)])
    assert len(tables) > 2
    sets = [set(t.tolist()) for t in texts]
    expected = [[i for i, s in enumerate(sets) if len(s & own) >= 0.8 * len(s | own)] for own in sets]
    assert [text_duplicates.alike(t, tables) for t in texts] == expected
    assert 40 < sum(map(len, expected)) < 1600


def test_signatures_estimate_the_weighted_similarity():
    errors = []
    for seed in range(40):
        a = invented_words(seed, 100)
        b = a[:80] + invented_words(seed + 1000, 20)
        texts = [" ".join(a + ["p q r s t"] * (seed % 7)), " ".join(b + ["p q r s t"] * (seed % 4))]
        owner, hashes, counts = text_duplicates.shingles(texts)
        left, right = (dict(zip(hashes[owner == i].tolist(), counts[owner == i].tolist(), strict=True)) for i in (0, 1))
        both = left.keys() | right.keys()
        true = sum(min(left.get(x, 0), right.get(x, 0)) for x in both) / sum(max(left.get(x, 0), right.get(x, 0)) for x in both)
        signature = text_duplicates.signatures(owner, hashes, counts, 2)
        errors.append((signature[0] == signature[1]).mean() - true)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09


def test_licence_notices(spark, odd):
    texts = ["intro text\nLicensed under the Apache License, Version 2.0.\nmore", "released under THE mit license", "under the general public opinion", "Licensed under CC BY-NC 4.0"]
    rows = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), ["doc_id"]).orderBy("doc_id").collect()
    assert [r["licence"] for r in rows] == ["Apache-2.0", "MIT", None, "CC-BY-NC-4.0"]
    assert rows[0]["dice"] == 1.0
    assert licences.find_licences(odd, ["doc_id"]).where("n_notices > 0").count() == 0


def test_whole_licence_texts_are_told_apart(spark):
    """Reworded, wrapped and filled in, as they stand in real files."""
    texts = dict(licence_texts.TEXTS)
    comment = "\n".join(f" * {line}" for line in texts["GPL-3.0"].replace("This program", "Harbour").splitlines())
    found_in = [
        ("MIT", "Copyright (c) 2020 A. Writer\n" + texts["MIT"].replace("AUTHORS OR COPYRIGHT HOLDERS", "AUTHORS") + "\nint main() {}"),
        ("BSD-3-Clause", texts["BSD-3-Clause"].replace("the copyright holder nor", "Harbour Works nor")),
        ("BSD-2-Clause", "words before " * 50 + texts["BSD-2-Clause"]),
        ("GPL-3.0", f"/*\n{comment}\n */"),
        (None, texts["MIT"][:300] + " and so on, as everybody knows."),
        (None, "the software is provided in the hope that it will be useful to any person " * 200),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(found_in)], "doc_id int, text string")
    rows = licences.find_licences(docs, ["doc_id"]).orderBy("doc_id").collect()
    assert [r["licence"] for r in rows] == [name for name, _ in found_in]
    assert all(r["n_notices"] == (r["licence"] is not None) for r in rows)
    both = spark.createDataFrame([(1, texts["Zlib"] + "\n---\n" + texts["ISC"])], "doc_id int, text string")
    assert licences.find_licences(both, ["doc_id"]).first()["licences"] == ["ISC", "Zlib"]


def test_mixing_meets_reachable_targets(spark):
    have = np.array([800.0, 100.0, 100.0, 50.0])
    take = mixing.rake(have, [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.6, 0.4]), np.array([0.5, 0.5])], 200)
    assert np.allclose([take[:2].sum(), take[::2].sum()], [120, 100], rtol=0.02) and (take <= have).all()
    docs = spark.range(20000).selectExpr("id doc_id", "if(id % 10 < 9, 'hot', null) source", "'en' lang", "'prose' topic", "10L n_tokens")
    rows = mixing.mix(docs, 0.2, {"source": {"hot": 0.5, mixing.REST: 0.5}}).where("kept").groupBy("source").count().collect()
    assert all(abs(r["count"] - 2000) < 200 for r in rows) and len(rows) == 2
    assert mixing.mix(docs.limit(0), 0.5).count() == 0


def test_small_sources_keep_the_sum_of_their_targets(spark):
    # Ten sources of 200 documents and twenty of 50: square roots give each kind half of the tokens.
    docs = spark.range(3000).selectExpr("id doc_id", "if(id < 2000, concat('large', id % 10), concat('small', id % 20)) source", "'en' lang", "'prose' topic", "10L n_tokens")
    kept = mixing.mix(docs, 0.5, max_values=10).where("kept and source like 'small%'").count()
    assert abs(kept - 750) < 60


def test_small_sources_are_evened_out_among_themselves(spark):
    # Square roots of 4 x 1000, 20 x 100 and 200 x 4 documents share 680 as 118, 187 and 375.
    docs = spark.range(6800).selectExpr(
        "id doc_id", "case when id < 4000 then concat('large', id % 4) when id < 6000 then concat('middle', id % 20) when id % 200 > 0 then concat('tiny', id % 200) end source",
        "'en' lang", "'prose' topic", "10L n_tokens",
    )
    mixed = mixing.mix(docs, 0.1, max_values=4)
    assert mixed.count() == 6800 == mixed.where("probability > 0").count()  # one tiny source is null
    kept = dict(mixed.where("kept").groupBy(F.regexp_extract("source", "[a-z]+", 0)).count().collect())
    assert abs(kept["large"] - 118) < 40 and abs(kept["middle"] - 187) < 50 and abs(kept["tiny"] - 375) < 60


def test_rare_forms_of_text_are_not_favoured(spark, tmp_path):
    text = "if(id % 25 = 0, 'a | b | c', 'plain words here so')"
    spark.range(10000).selectExpr("id doc_id", "'web' source", "'en' lang", f"{text} text").write.parquet(str(tmp_path / "documents.parquet"))
    mixed = jobs.balanced_mix(spark, str(tmp_path)).where("topic = 'table'")
    assert mixed.count() == 400 and abs(mixed.where("kept").count() - 200) < 45


def test_a_corpus_with_empty_texts_is_balanced(spark):
    docs = spark.createDataFrame([(1, "web", "en", "a | b"), (2, "web", "en", ""), (3, "web", None, None)], "doc_id long, source string, lang string, text string")
    assert {row["doc_id"] for row in corpus_pipeline.balance(spark, docs, "").collect()} <= {1}


def test_every_document_is_mixed_also_empty_ones(spark, tmp_path):
    spark.createDataFrame([(1, "web", "en", "a | b"), (2, "web", "en", ""), (3, None, None, None)], "doc_id long, source string, lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.balanced_mix(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r["topic"], r["n_tokens"]) for r in rows] == [("table", 3), ("prose", 0), ("prose", 0)] and not rows[1]["kept"]


def test_likelihoods_count_exactly_and_add_up(spark, odd):
    vocabulary = [bytes([i]) for i in range(256)] + [b" ka", b" lo", b"mi"]
    docs = spark.createDataFrame([(i, " ".join(invented_words(i, 50))) for i in range(60)], "doc_id long, text string")
    model = language_model.train(docs, vocabulary)
    counts = language_model.count_tokens(docs)
    rows = language_model.score(odd, counts, model).collect()
    assert [r["n_tokens"] for r in rows] == [1, 1, 1, 3, 2, 2, 3, 12001]
    assert {r["train_tokens"] for r in rows} == {60 * 51}
    assert max(r["score"] for r in rows) < 0
    assert rows[0]["n_known"] == 1 and rows[0]["score"] == rows[1]["score"]
    # Within each class, the subwords' shares add up to 1.
    assert np.isclose(np.bincount(model.class_of, np.exp(model.log_share))[np.unique(model.class_of)], 1, rtol=1e-4).all()
    scored = language_model.score(docs, counts, model).agg(F.sum("score"), F.sum("n_tokens")).first()
    assert -8 < scored[0] / scored[1] < 0


def test_base_scores_equal_a_plain_count(spark, odd):
    known = [" ".join(invented_words(i, i % 40)) for i in range(200)] + [None, "", "Déjà  Ka\u00a0lo\x0b ka"]
    docs = spark.createDataFrame(list(enumerate(known)), "doc_id long, text string")

    def tokens(text):
        upper_to_lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(upper_to_lower)), None]

    counts = Counter(t for text in known for t in tokens(text))
    norm = counts.total() + 0.1 * (len(counts) + 1)
    model = language_model.train(docs, [bytes([i]) for i in range(256)])
    for frame in (odd.where("doc_id is not null").dropDuplicates(["doc_id"]), docs):
        texts = dict(frame.select("doc_id", "text").collect())
        rows = language_model.score(frame, language_model.count_tokens(docs), model).collect()
        assert len(rows) == len(texts)
        for row in rows:
            own = tokens(texts[row["doc_id"]])
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), counts.total())
            assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 0.1) / norm) for t in own), rel_tol=1e-9)


def test_the_language_model_learns_from_every_text(spark):
    vocabulary = [bytes([i]) for i in range(256)] + [b" ka", b" lo"]
    subwords = language_model.Subwords.of(vocabulary)
    texts = [" ".join(invented_words(i, 60)) for i in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids, _ = subwords.split(language_model.split_tokens(texts))
    sizes = []
    for part in (docs.where("doc_id < 2000"), docs):
        found = language_model.gather(part, subwords).cache()
        sizes.append(found.where("window is not null").count())
    counted = np.zeros(len(vocabulary) + 1)
    for row in found.where("window is null").collect():
        counted[row["pair"] // language_model.BUCKETS] += row["n"]
    assert (counted == np.bincount(ids, minlength=len(counted))).all()
    assert 1.9 < sizes[1] / sizes[0] < 2.1
    assert sizes[1] * language_model.WINDOW >= len(ids)  # no stretch is left out

    model = language_model.train(docs, vocabulary)
    again = language_model.split_tokens([" ".join(invented_words(i, 60)) for i in range(9000, 9100)])
    shuffled = language_model.split_tokens([" ".join("".join(sorted(w)) for w in invented_words(i, 60)) for i in range(9000, 9100)])
    assert language_model.log_probabilities(model, again).sum() > 0.8 * language_model.log_probabilities(model, shuffled).sum()
    empty = language_model.train(docs.limit(0), vocabulary)
    assert np.isfinite(language_model.log_probabilities(empty, again)).all()


def test_the_network_learns_along_the_slope_of_its_loss():
    rng = np.random.default_rng(2)
    w = {name: x.astype(float) for name, x in language_model._initial(rng.integers(0, language_model.CLASSES, 50), np.ones(50), 1).items()}
    ids, target = rng.integers(0, 50, (3, language_model.WINDOW)), rng.integers(0, language_model.CLASSES, (3, language_model.WINDOW))

    def loss(name: str, step: float) -> float:
        moved = w | {name: w[name].copy()}
        moved[name].flat[1] += step
        logits = language_model._forward(moved, ids)[-1] @ moved["out"] + moved["bias"]
        return float((np.log(np.exp(logits).sum(axis=2)) - np.take_along_axis(logits, target[..., None], 2)[..., 0]).mean())

    slopes = language_model._gradients(w, ids, target)
    for name in ("out", "bias", "query", "key", "value", "position"):
        assert slopes[name].flat[1] == pytest.approx((loss(name, 1e-5) - loss(name, -1e-5)) / 2e-5, rel=1e-4, abs=1e-7)


def test_insults_deep_inside_long_words_are_read():
    """Made-up words without spaces; 'vilething' stands for an insult."""
    texts = [("good fine nice " * 5 + str(i)) for i in range(60)] + [f"good vilething fine {i}" for i in range(60)]
    model = toxicity.fit(texts, np.repeat([0, 1], 60))
    long = ["good" * 20, "good" * 20 + "vilething" + "fine" * 20]
    words, place, buckets = toxicity._distinct_words(long)
    assert (words.ends - words.starts).max() == toxicity.LONGEST and sum(np.diff(words.bounds)) == len(place)
    inputs = toxicity._inputs(buckets, model.ties)[place]
    assert inputs[: words.bounds[1], 1:].max() < inputs[words.bounds[1] :, 1:].max()
    same = batches.split_words(["short words stay as they are"])
    assert toxicity._short_words(same) is same


def test_words_with_inner_spaces_are_spelled_alone():
    """Made-up texts with spaces that are no bounds of words."""
    subwords = language_model.Subwords.of(jobs.vocabulary())
    texts = ["\xa0 \xa0\xa0 x", "a b c", "\x85\x85 \x1c", "", "plain words"]
    ids, bounds = subwords.split(language_model.split_tokens(texts))
    encoding, end = language_model.Spelling(subwords.ranks, "test").encoding, len(subwords.ranks)
    want = [[i for word in text.encode().split() for i in encoding.encode_ordinary(" " + word.decode())] + [end] for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == want
