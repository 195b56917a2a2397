"""From raw documents to a training corpus, in five stages.

Each stage takes (spark, docs, source_dir) and returns the documents to hand
on. ``run`` writes every stage's result to the session's shared folder and reads
it again, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart import storage
from staymart.llm import contamination, jobs, mixing, secret_scan, text_duplicates, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.train(docs, jobs.read(spark, source_dir, "labels"))
    scored = toxicity.score(docs, model, docs.columns, name="_toxicity")
    return scored.where(F.col("_toxicity") < jobs.TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return text_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return contamination.remove_contaminated(docs, jobs.read(spark, source_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and n_chars to match."""
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs.select(F.struct("*").alias("row"), "text"), ratios)
    clean = found.select("row", F.when(F.size("spans") > 0, secret_scan.redact(F.col("text"), F.col("spans"))).otherwise(F.col("text")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("clean") == F.col("row.text"), F.col("row.n_chars")).otherwise(F.length("clean"))}
    return clean.select(*(changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def balance(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents drawn so that no source or language dominates, and forms of text
    keep their shares."""
    kept = mixing.mix(jobs.measured(docs), keep_share=0.5, powers=jobs.MIX_POWERS).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("mixing", balance),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus that all stages leave of the table ``documents``."""
    folder = storage.run_folder(spark, "corpus")
    docs = jobs.read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
