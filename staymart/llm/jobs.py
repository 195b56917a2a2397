"""One function per job, each taking (spark, source_dir).

``source_dir`` is a folder or address that holds the tables ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as Parquet. Every job reads its
whole tables and returns a result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart import storage
from staymart.llm import (
    contamination, hard_negatives, language, language_model, licences, mixing, repetition, secret_scan, text_duplicates, token_counts, token_files,
    toxicity, vector_duplicates,
)

TOXIC_FROM = 0.7
END_TOKEN = 2
#: The form of a text says little about its subject, so forms keep their shares.
MIX_POWERS = {"topic": 1.0}


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold for every id, for keeping rows out of training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def tokenizer_file(name: str) -> str:
    """The path of a file in the folder that TOKENIZER_DIR names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary() -> list[bytes]:
    """The byte-pair vocabulary's byte strings, by rank."""
    return token_counts.read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds in three."""
    docs = read(spark, source_dir, "documents")
    model = toxicity.train(docs.where(fold("doc_id", 3) != 1), read(spark, source_dir, "labels"))
    scored = toxicity.score(docs, model, ["doc_id"])
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from two folds in three."""
    docs = read(spark, source_dir, "documents")
    model = language.train(docs.where(fold("doc_id", 3) != 1))
    found = language.predict(docs, model, ["doc_id"])
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and vocabulary tokens of every document, for budgeting training
    runs."""
    return token_counts.count_tokens(read(spark, source_dir, "documents"), vocabulary(), ["doc_id"])


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, ratios)
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [
        F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}")
        for kind in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)
    ]
    digest = F.sha2(secret_scan.listed(F.col("base_spans")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark item's passages."""
    found = contamination.find_contamination(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, group and keeper of every embedding, at a cosine of 0.95."""
    return vector_duplicates.near_duplicates(read(spark, source_dir, "embeddings"))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, and which one to keep."""
    found = text_duplicates.near_duplicates(read(spark, source_dir, "documents"))
    return found.select("doc_id", "class_id", "class_size", "kept")


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine folds in ten."""
    docs = read(spark, source_dir, "documents")
    known = docs.where(fold("doc_id", 10) != 0)
    scored = language_model.score(docs, language_model.count_tokens(known), language_model.train(known, vocabulary()))
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), *scored.columns[1:])


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.find_licences(read(spark, source_dir, "documents"), ["doc_id"])


def balanced_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents to keep for half of all tokens with sources and languages
    evened out, and forms of text in their present shares."""
    return mixing.mix(measured(read(spark, source_dir, "documents")), keep_share=0.5, powers=MIX_POWERS)


def measured(docs: DataFrame) -> DataFrame:
    """The columns that mixing needs, with the form of a text as its topic."""
    text = F.col("text")
    return docs.select("doc_id", "source", "lang", mixing.form_of(text).alias("topic"), mixing.tokens_of(text).alias("n_tokens"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to packed files in the shared folder, and
    read them back: where each document begins, how long it is, and a checksum."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    files = token_files.write_tokens(read(spark, source_dir, "documents"), definition, storage.run_folder(spark, "tokens"), END_TOKEN)
    return token_files.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document (doc_id, text): how many, the
    longest one, and digests of all runs and of the text without repeats."""
    found = repetition.collapse_runs(docs, ["doc_id"])
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    longest = F.array_max(ranked)
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector (vec_id, embedding, label)."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
