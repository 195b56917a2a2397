"""Find and remove benchmark passages in documents.

Texts are compared as windows of ten consecutive words. All windows of the
benchmark are hashed into a bit set of bounded size that is sent along with the
plan; each document's windows are tested against it while the document is
scanned, so only the few that pass are shuffled and compared word by word.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart import storage

WINDOW = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MOST_BITS = 1 << 23


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters and digits, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def _hash(words: Column, position: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(words, position + i) for i in range(length)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct (length, window, items): every run of ten words of an item, or
    the whole of a shorter one, with the items that hold it."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = F.transform(starts, lambda i: F.slice(F.col("words"), i, length))
    exploded = items.select("item_id", length.alias("length"), F.explode(windows).alias("window"))
    return exploded.groupBy("length", "window").agg(F.collect_set("item_id").alias("items"))


def _bit_set(windows: DataFrame, lengths: list[int]) -> tuple[Column, int]:
    """A literal array of 64-bit words in which the bit of every window's hash
    is set, and its number of bits. A larger benchmark never gets more than
    MOST_BITS; more windows then pass on to the exact comparison."""
    bits = 1 << 16
    while bits < min(MOST_BITS, 128 * windows.count()):
        bits *= 2
    key = F.coalesce(*(F.when(F.col("length") == n, _hash(F.col("window"), F.lit(0), n)) for n in lengths))
    slot = F.pmod(key, F.lit(bits))
    one = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    rows = windows.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(one).alias("bits")).collect()
    held = {row["word"]: row["bits"] for row in rows}
    return F.split(F.lit(",".join(str(held.get(i, 0)) for i in range(bits // 64))), ",").cast("array<bigint>"), bits


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_hash, n_words,
    n_hit (words inside a benchmark window) and items (sorted item ids as
    strings whose windows occur).

    Null and empty texts have no words and no hits. Repeated rows each get
    their row. An empty benchmark gives no hits.
    """
    windows = storage.cut_lineage(benchmark_windows(benchmark))
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())
    key = ["doc_id", "text_hash"]
    words = F.col("words")
    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    scanned = scanned.select(*key, "words", F.posexplode_outer("words").alias("position", "word"))
    first = F.coalesce(F.col("position") == 0, F.lit(True))
    found = [F.struct(F.lit(0).alias("length"), first.alias("yes"))]
    if lengths:
        bit_set, bits = _bit_set(windows, lengths)
        for n in lengths:
            slot = F.pmod(_hash(words, F.col("position"), n), F.lit(bits))
            scanned = scanned.withColumn(f"slot_{n}", slot)
            test = F.get(bit_set, (F.col(f"slot_{n}") / 64).cast("int")).bitwiseAND(F.expr(f"shiftleft(1L, cast(slot_{n} % 64 as int))")) != 0
            inside = F.col("position") + n <= F.size(words)
            found.append(F.struct(F.lit(n).alias("length"), F.coalesce(test & inside, F.lit(False)).alias("yes")))
    anything = found[0]["yes"]
    for one in found[1:]:
        anything = anything | one["yes"]
    scanned = scanned.where(anything)
    passed = F.explode(F.filter(F.array(*found), lambda x: x["yes"]))
    scanned = scanned.select(*key, "words", "position", passed.alias("test"))
    length = F.col("test.length")
    scanned = scanned.select(
        *key, F.greatest(F.size("words"), F.lit(0)).alias("n_words"), "position", length.alias("length"),
        F.when(length > 0, F.slice("words", F.col("position") + 1, length)).alias("window"),
    )
    scanned = storage.cut_lineage(scanned)
    rows = scanned.where("length = 0").groupBy(*key).agg(F.max("n_words").alias("n_words"), F.count("*").alias("copies"))
    hits = scanned.where("length > 0").join(windows, ["length", "window"])
    covered = hits.select(*key, F.explode(F.sequence("position", F.col("position") + F.col("length") - 1)).alias("at")).distinct()
    items = hits.select(*key, F.explode(F.col("items").cast("array<string>")).alias("item")).distinct()
    parts = rows.select(*key, "n_words", "copies", F.lit(0).alias("n_hit"), F.lit(None).cast("array<string>").alias("items"))
    parts = parts.unionByName(covered.groupBy(*key).agg(F.count("*").alias("n_hit")), allowMissingColumns=True)
    parts = parts.unionByName(items.groupBy(*key).agg(F.collect_list("item").alias("items")), allowMissingColumns=True)
    merged = parts.groupBy(*key).agg(
        F.max("n_words").cast("long").alias("n_words"), F.max("copies").alias("copies"),
        F.max("n_hit").cast("long").alias("n_hit"), F.max("items").alias("items"),
    )
    items = F.array_sort(F.coalesce("items", F.array().cast("array<string>")))
    merged = merged.select(*key, "n_words", "n_hit", items.alias("items"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return merged.drop("copy")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window; all
    columns and other rows stay as they are."""
    bad = find_contamination(docs, benchmark).where("n_hit > 0").select("text_hash").distinct()
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["text_hash"], "left_anti")
