"""Near-duplicate texts by weighted MinHash signatures and exact comparison.

A text is the multiset of its runs of five words. BagMinHash signatures are
drawn for it: each run starts Poisson processes over its possible counts, in
blocks of doubling width, and a signature keeps the earliest point that falls
on each of its components. Two texts agree on a component with a probability
equal to their weighted Jaccard similarity, and a text's signature needs only
the first few points of each run.

Signatures are cut into bands. Texts that share a band are compared exactly with
one of them, the band's pivot, so that large groups of copies cost linear work.
Where that leaves a band's texts in several groups, they are placed again by
their rarest runs. Two texts alike to 80 % always share one of the rarest fifth,
so every such pair among them meets. There the texts of small groups are
compared with those of all others, some at a time, until each text has been
compared or is in one group with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from staymart import storage
from staymart.llm import batches
from staymart.llm.components import components

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 20, 4
COMPONENTS = BANDS * BAND_ROWS
SIMILARITY = 0.8
PIVOT_MEMBERS = 256
BLOCK_PIVOTS = 128
COMMON_RUNS = 1 << 18
TABLE_CELLS = 1 << 23
STEP = np.uint64(0x2545F4914F6CDD1D)
OWNER_BITS, HASH_BITS = np.uint64(21), np.uint64(43)  # a chunk holds at most 2**20 texts, and one more


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct runs of five words: their text, hash and count, in
    order of text and hash. A shorter text is one run; a wordless one has none."""
    runs, bounds = batches.run_hashes(batches.split_words([t.lower() for t in texts]), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    found, counts = np.unique((owner << HASH_BITS) | (runs >> OWNER_BITS), return_counts=True)
    return (found >> HASH_BITS).astype(np.int64), found << OWNER_BITS, counts


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """Signature components as 64-bit values, a row for each text; rows of texts
    without runs are 0."""
    weight = np.bincount(owner, counts, texts)
    out = np.zeros((texts, COMPONENTS), np.uint64)
    open_texts, until = weight > 0, np.zeros(texts)
    until[open_texts] = (np.log(COMPONENTS) + 4) / weight[open_texts]
    while open_texts.any():
        earliest, point = np.full(texts * COMPONENTS, np.inf), np.zeros(texts * COMPONENTS, np.uint64)
        lower, width = 0, 1
        take = open_texts[owner]
        while take.any():  # one process for each run and block of counts (lower, lower + width]
            of, seed, count = owner[take], batches.mix(hashes[take] + np.uint64(lower)), counts[take]
            time = np.zeros(len(of))
            while len(of):
                seed = seed + STEP
                drawn = batches.mix(seed)
                time = time - np.log(_uniform(drawn)) / (COMPONENTS * width)
                going = time < until[of]
                of, seed, count, time, drawn = of[going], seed[going], count[going], time[going], drawn[going]
                second = batches.mix(drawn)
                slot = of * COMPONENTS + ((second >> np.uint64(32)) * np.uint64(COMPONENTS) >> np.uint64(32)).astype(np.int64)
                level = lower + 1 + ((second & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
                held = level <= count
                np.minimum.at(earliest, slot[held], time[held])
                first = held & (time == earliest[slot])
                point[slot[first]] = drawn[first]
            lower, width = lower + width, max(1, lower + width)
            take = open_texts[owner] & (counts > lower)
        full = open_texts & np.isfinite(earliest.reshape(texts, -1)).all(axis=1)
        out[full] = point.reshape(texts, -1)[full]
        open_texts &= ~full
        until *= 2
    return out


def _sketch(texts: list[str]) -> list:
    owner, hashes, counts = shingles(texts)
    signature = signatures(owner, hashes, counts, len(texts))
    some = signature.any(axis=1)
    bands = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        bands = batches.mix(bands * batches.BASE + signature[:, i::BAND_ROWS])
    return [[b if ok else None for b, ok in zip(bands.view(np.int64), some, strict=True)]]


def _elements(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's runs of five words with repetitions told apart, so that they
    form a set: their text and hash."""
    owner, hashes, counts = shingles(texts)
    repetition = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(owner, counts), batches.mix(np.repeat(hashes, counts) + repetition.astype(np.uint64) * STEP)


def run_tables(texts: list[np.ndarray]) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Which of some texts, given as sets of runs, hold which runs.

    Each table covers consecutive texts: the first one's number, their runs in order,
    a row of 0 and 1 for each run, and the texts' sizes. Long texts get more tables,
    so that none has over ``TABLE_CELLS`` cells, unless for a single text.
    """
    sizes, tables, begin = np.array([len(runs) for runs in texts]), [], 0
    while begin < len(texts):
        cells = np.cumsum(sizes[begin:]) * np.arange(1, len(texts) - begin + 1)
        end = begin + max(1, int(np.searchsorted(cells, TABLE_CELLS, "right")))
        known, at = np.unique(np.concatenate(texts[begin:end]), return_inverse=True)
        holds = np.zeros((len(known), end - begin), np.int32)
        holds[at, np.repeat(np.arange(end - begin), sizes[begin:end])] = 1
        tables.append((begin, known, holds, sizes[begin:end]))
        begin = end
    return tables


def alike(runs: np.ndarray, tables: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> list[int]:
    """The numbers of the texts in ``tables`` that are alike to a set of runs. All
    texts of a table are compared at once."""
    found = []
    for begin, known, holds, sizes in tables:
        at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        shared = holds[at[known[at] == runs]].sum(axis=0, dtype=np.int32)
        found += (begin + np.flatnonzero(shared >= SIMILARITY * (len(runs) + sizes - shared))).tolist()
    return found


def _rarest_runs(docs: DataFrame) -> DataFrame:
    """(node, key): of each text (node, text) the rarest fifth of its runs and one more.

    Two texts without a common key differ in so many runs that they are alike to
    less than 80 %. That holds for any order that all texts share: the counts of
    the most common runs, which come last, only keep the keys' groups small.
    """
    fields = [StructField("token", LongType()), StructField("n", LongType())]

    def count(texts: list[str]) -> list:
        found, n = np.unique(_elements(texts)[1], return_counts=True)
        return [found.view(np.int64), n]

    counts = batches.map_texts(docs, [], "text", fields, count).groupBy("token").agg(F.sum("n").alias("n")).where("n > 1")
    shared = docs.sparkSession.sparkContext.broadcast(batches.most_common(storage.store(counts), COMMON_RUNS))

    def choose(texts: list[str]) -> list:
        common, n = shared.value
        owner, elements = _elements(texts)
        at = np.minimum(np.searchsorted(common, elements), max(len(common) - 1, 0))
        seen = np.where(common[at] == elements, n[at], 0) if len(common) else np.zeros(len(elements), np.int64)
        order = np.lexsort((elements, seen, owner))
        sizes = np.bincount(owner, minlength=len(texts))
        begins = np.cumsum(sizes) - sizes
        most = np.floor(sizes * (1 - SIMILARITY) + 1e-6).astype(np.int64) + 1
        return [[elements[order[a : a + min(m, size)]].view(np.int64) for a, m, size in zip(begins, most, sizes, strict=True)]]

    keys = batches.map_texts(docs, ["node"], "text", [StructField("keys", ArrayType(LongType()))], choose)
    return keys.select("node", F.explode("keys").alias("key"))


def _links(members: DataFrame, pivots: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): texts of one key, a pivot and a member, whose exact multisets are
    alike and whose groups are not yet one.

    ``members`` and ``pivots`` have columns key, node and component; ``docs`` has
    a row (node, text) for every node. A key with many members is dealt to
    several tasks, each with its own copy of the key's few pivots.
    """
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / PIVOT_MEMBERS).alias("parts"))
    dealt = members.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))).withColumn("member", F.lit(1))
    copied = pivots.join(sizes, "key").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn("member", F.lit(0))
    rows = dealt.unionByName(copied).join(docs, "node").select("key", "part", "member", "node", "component", "text")

    def compare(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, tables = None, [], []
        for batch in arrow:
            for begin, texts in batches.chunks(batch.column(5).to_pylist()):
                owner, elements = _elements(texts)
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                columns = [batch.column(i).slice(begin, len(texts)).to_pylist() for i in range(5)]
                found = []
                for i, (key, part, member, node, component) in enumerate(zip(*columns, strict=True)):
                    runs = elements[bounds[i] : bounds[i + 1]]
                    if place != (key, part):
                        place, held, tables = (key, part), [], []
                    if not member:
                        held.append((node, component, runs.copy()))
                        continue
                    tables = tables or run_tables([pivot_runs for *_, pivot_runs in held])
                    joined = {component}
                    for at in alike(runs, tables):
                        pivot, its, _ = held[at]
                        if its not in joined:
                            found.append((pivot, node))
                            joined.add(its)
                yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.binary()) for i in (0, 1)], names=["a", "b"])

    # With a number of its own, the exchange keeps its tasks: little text can mean many comparisons.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "key", "part").sortWithinPartitions("key", "part", "member")
    return storage.store(rows.mapInArrow(compare, "a binary, b binary"))


def _with_pivots(bands: DataFrame) -> DataFrame:
    """(band, node, pivot) for bands of several texts. The pivot is the text
    that shares most bands with most others: among the copies of one text, the
    text itself."""
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = bands.join(sizes, "band")
    fame = shared.groupBy("node").agg(F.sum("size").alias("fame"))
    shared = storage.store(shared.join(fame, "node").select("band", "node", "fame"))
    pivots = shared.groupBy("band").agg(F.max(F.struct("fame", "node")).alias("top")).select("band", F.col("top.node").alias("pivot"))
    return shared.join(pivots, "band").select("band", "node", "pivot")


def _of_several_groups(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, node, component) for keys whose texts are in more than one group.
    Of keys with the same texts, one stays."""
    placed = keys.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("texts")
    ).where("least < most")
    return placed.join(mixed.groupBy("least", "most", "size", "texts").agg(F.min("key").alias("key")).select("key"), "key")


def _rare_pivots(placed: DataFrame, most: int) -> DataFrame:
    """Rows of ``placed`` with a block number: for each key, up to ``most`` texts of
    its smallest groups, in blocks that a task can hold."""
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("size"))
    order = Window.partitionBy("key").orderBy("size", "node")
    ranked = placed.join(sizes, ["key", "component"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("key", "node", "component", F.floor((F.col("rank") - 1) / BLOCK_PIVOTS).alias("block"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key, class_id,
    class_size and kept.

    Texts are linked if they are equal or if the weighted Jaccard similarity of
    their runs of five words (letters and digits, in lower case) is at least
    0.8. class_id is the smallest doc_id that links lead to, class_size the
    number of rows in the class; kept marks the row with that id. A null or
    empty text links with nothing, and a text without words only with its exact
    copies. Repeated rows share their class; all with its id are kept.
    """
    text = F.when(F.length("text") > 0, F.col("text"))
    keyed = docs.select("doc_id", F.unhex(F.md5(text)).alias("node"), text.alias("text"))
    fields = [StructField("bands", ArrayType(LongType()))]
    sketched = storage.store(batches.map_texts(keyed, ["doc_id", "node"], "text", fields, _sketch))
    # Equal texts have equal sketches, so any of their rows will do.
    texts = sketched.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.min("bands").alias("bands")
    )
    texts = storage.store(texts)
    bands = storage.store(_with_pivots(texts.select("node", F.explode("bands").alias("band"))))
    chosen = bands.select("node").distinct().join(texts.select("node", "doc_id"), "node")
    compared = storage.store(keyed.join(chosen, ["node", "doc_id"], "left_semi").select("node", "text"))
    pairs = storage.store(bands.where("node <> pivot").select(F.xxhash64("pivot").alias("key"), "pivot", "node").distinct())
    pivots = pairs.select("key", F.col("pivot").alias("node"), F.col("pivot").alias("component")).distinct()
    groups = components(_links(pairs.select("key", "node", F.col("node").alias("component")), pivots, compared))
    unsettled = _of_several_groups(bands.select(F.col("band").alias("key"), "node"), groups).select("node").distinct()
    keys, most = storage.store(_rarest_runs(compared.join(unsettled, "node", "left_semi"))), BLOCK_PIVOTS // 4
    while True:
        placed = storage.store(_of_several_groups(keys, groups))
        if placed.isEmpty():
            break
        pivots = storage.store(_rare_pivots(placed, most))
        in_block = F.xxhash64("key", "block").alias("key")
        members = placed.join(pivots.select("key", "block").distinct(), "key").select(in_block, "node", "component")
        groups = components(_links(members, pivots.select(in_block, "node", "component"), compared).union(groups))
        keys, most = placed.join(pivots, ["key", "node"], "left_anti").select("node", "key"), 4 * most
    named = texts.join(groups, "node", "left").select("node", "doc_id", "copies", F.coalesce("component", "node").alias("component"))
    classes = named.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"))
    of_text = named.join(classes, "component").select("node", "class_id", "class_size")
    rows = sketched.select("doc_id", "node").join(of_text, "node", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return rows.select(
        "doc_id", F.col("node").alias("text_key"), class_id.alias("class_id"), F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce(class_id == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
