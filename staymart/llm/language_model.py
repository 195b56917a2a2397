"""Log-probabilities of texts, from token counts and from a small attention model.

Tokens are runs of characters between white space, with A to Z in lower case,
and one end for each text. Their counts over the whole corpus give a unigram
score. The other score comes from a causal self-attention model over subwords,
trained with numpy in Spark tasks over the whole corpus: it predicts a class for
the next subword, and the subword's share of its class completes the probability.
Texts are read in overlapping windows, and each subword is scored once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart import storage
from staymart.llm import batches
from staymart.llm.vector_duplicates import fit_centres

WINDOW, STRIDE = 16, 12
WIDTH = 16
CLASSES = 32
BLOCK_WINDOWS = 512
BUCKETS = 32
BATCH = 256
START_WINDOWS = 50_000
TASK_WINDOWS = 200_000
COMMON_TOKENS = 1 << 18
CACHED_WORDS = 1_000_000
SPACES = "\t\n\x0b\x0c\r "
END = 0  # stands for a text's end among token hashes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, Spelling] = {}


def inside_token(character: str) -> bool:
    return character not in SPACES


def split_tokens(texts: list[str]) -> batches.Words:
    """Runs of characters other than white space, with A to Z in lower case."""
    return batches.split_words([t.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") for t in texts], inside_token)


# ------------------------------------------------------------ token counts


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """(token, n): the hash of every distinct token and its count over all rows.

    Tasks add up what they read before it is shuffled. A null text is empty: it
    has only its end.
    """
    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tokens, place = np.unique(np.concatenate([t for t, _ in held]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], names=["token", "n"])

    def count(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in arrow:
            for _, texts in batches.chunks(batch.column(0).to_pylist()):
                held.append(np.unique(split_tokens(texts).hashes, return_counts=True))
                held.append((np.array([END], np.uint64), np.array([len(texts)])))
                if len(held) >= 32:
                    yield merged(held)
                    held = []
        if held:
            yield merged(held)

    return docs.select(text).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


# --------------------------------------------------------------- subwords


class Spelling:
    """Subword ids of words, remembered from chunk to chunk."""

    def __init__(self, ranks: dict[bytes, int], name: str) -> None:
        self.encoding = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.begins_word = np.zeros(len(ranks), bool)
        self.begins_word[[i for piece, i in ranks.items() if piece[:1] == b" "]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # words in order, and which one of ``starts`` is theirs
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def spell(self, words: batches.Words, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All remembered ids, and where those of the words ``keys``, in order, begin
        and how many they are. ``first`` says where each word stands."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        at = np.searchsorted(self.known, keys)
        new = np.flatnonzero(np.append(self.known, 0)[at] != keys if len(self.known) else np.ones(len(keys), bool)).tolist()
        if new:
            spelled = {i: words.codes[a:b].tobytes().decode("utf-32-le", "replace") for i, a, b in zip(new, words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)}
            # Words without any white space are spelled as one text, in which each begins
            # with the only space; words that hold some, such as no-break spaces, alone.
            plain = [i for i in new if spelled[i].split() == [spelled[i]]]
            others = sorted(set(new) - set(plain))
            joined = np.array(self.encoding.encode_ordinary("".join(" " + spelled[i] for i in plain)), np.int32)
            alone = [self.encoding.encode_ordinary(" " + spelled[i]) for i in others]
            sizes = [*np.diff(np.append(np.flatnonzero(self.begins_word[joined]), len(joined))), *map(len, alone)]
            place = np.empty(len(keys), np.int64)
            place[plain + others] = np.arange(len(new)) + len(self.starts) - 1
            self.known, self.place = np.insert(self.known, at[new], keys[new]), np.insert(self.place, at[new], place[new])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes, dtype=np.int64))
            self.ids = np.concatenate([self.ids, joined, np.array([i for part in alone for i in part], np.int32)])
        at = self.place[np.searchsorted(self.known, keys)]
        return self.ids, self.starts[at], self.starts[at + 1] - self.starts[at]


@dataclass
class Subwords:
    """A vocabulary of byte strings, loaded once in each Python worker."""

    ranks: dict[bytes, int]
    name: str

    @classmethod
    def of(cls, vocabulary: list[bytes]) -> Subwords:
        return cls({piece: i for i, piece in enumerate(vocabulary)}, hashlib.sha256(b"\n".join(vocabulary)).hexdigest())

    def split(self, words: batches.Words) -> tuple[np.ndarray, np.ndarray]:
        """The subword ids of all texts, each text closed by the id after the
        last one, and bounds as in ``Words``."""
        if self.name not in _encoders:
            _encoders[self.name] = Spelling(self.ranks, self.name)
        distinct, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        flat, begins, sizes = _encoders[self.name].spell(words, distinct, first)
        # A text's end is one more word of one piece.
        place = np.insert(place, words.bounds[1:], len(begins))
        flat, begins, sizes = np.append(flat, len(self.ranks)), np.append(begins, len(flat)), np.append(sizes, 1)
        lengths = sizes[place]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(begins[place] - ends + lengths, lengths)
        return flat[at], np.append(0, ends[words.bounds[1:] + np.arange(len(words.bounds) - 1)])


# --------------------------------------------------------- attention model


@dataclass
class AttentionModel:
    subwords: Subwords
    class_of: np.ndarray
    log_share: np.ndarray
    weights: dict[str, np.ndarray]


def _forward(w: dict[str, np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after each of the window's subwords, seeing only earlier ones, and
    what leads to it."""
    x = w["embedding"][ids] + w["position"]
    q, k, v = (x @ w[name] for name in ("query", "key", "value"))
    heed = np.exp(np.clip(q @ k.transpose(0, 2, 1), -30, 30)) * np.tri(ids.shape[1], dtype=np.float32)
    heed /= heed.sum(axis=2, keepdims=True)
    return x, q, k, v, heed, np.tanh(x + heed @ v)


def _gradients(w: dict[str, np.ndarray], ids: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy, with the embedding's as one row per subword read."""
    x, q, k, v, heed, state = _forward(w, ids)
    logits = state @ w["out"] + w["bias"]
    error = np.exp(logits - logits.max(axis=2, keepdims=True))
    error /= error.sum(axis=2, keepdims=True)
    np.put_along_axis(error, target[..., None], np.take_along_axis(error, target[..., None], 2) - 1, 2)
    error /= target.size
    both = lambda a, b: a.reshape(-1, a.shape[2]).T @ b.reshape(-1, b.shape[2])
    dsum = error @ w["out"].T * (1 - state**2)
    dheed = dsum @ v.transpose(0, 2, 1)
    dscore = heed * (dheed - (heed * dheed).sum(axis=2, keepdims=True))
    dq, dk, dv = dscore @ k, dscore.transpose(0, 2, 1) @ q, heed.transpose(0, 2, 1) @ dsum
    dx = dsum + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
    return {
        "out": both(state, error), "bias": error.sum(axis=(0, 1)), "query": both(x, dq), "key": both(x, dk),
        "value": both(x, dv), "position": dx.sum(axis=0), "embedding": dx.reshape(-1, WIDTH),
    }


def _classes(table: np.ndarray, seed: int) -> np.ndarray:
    """Subwords grouped by what comes before them: a row per subword, a column per
    bucket of earlier subwords, with counts."""
    counts, size = table.sum(axis=1), len(table)
    table = np.sqrt(table)
    table -= table.sum(axis=1, keepdims=True) * np.sqrt(table.mean(axis=0)) / max(np.sqrt(table.mean(axis=0)).sum(), 1e-9)
    length = np.linalg.norm(table, axis=1)
    frequent = np.flatnonzero((counts >= 5) & (length > 0))
    classes = np.zeros(size, np.int64)
    if len(frequent):
        unit = table[frequent] / length[frequent, None]
        classes[frequent] = 1 + (unit @ fit_centres(unit, CLASSES - 2, seed=seed).T).argmax(axis=1)
    classes[size - 1] = CLASSES - 1  # the end of a text
    return classes


def _initial(classes: np.ndarray, counts: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"embedding": (len(classes), WIDTH), "position": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}
    w = {name: rng.normal(0, 0.25, shape).astype(np.float32) for name, shape in shapes.items()}
    bias = np.log(np.bincount(classes, counts, CLASSES) + 1).astype(np.float32)
    return w | {"bias": bias - bias.max()}


def _descend(w: dict[str, np.ndarray], classes: np.ndarray, drawn: Iterable[np.ndarray], rates: np.ndarray) -> None:
    """One step on each batch of windows, which hold one subword more than is read."""
    moments = {name: [np.zeros_like(x), np.zeros_like(x)] for name, x in w.items()}
    for windows, rate in zip(drawn, rates, strict=True):
        ids = windows[:, :-1]
        for name, grad in _gradients(w, ids, classes[windows[:, 1:]]).items():
            rows = slice(None)
            if name == "embedding":  # only the rows that were read change
                rows, place = np.unique(ids, return_inverse=True)
                order = np.argsort(place.ravel(), kind="stable")
                grad = np.add.reduceat(grad[order], np.searchsorted(place.ravel()[order], np.arange(len(rows))))
            mean, square = (m[rows] for m in moments[name])
            mean, square = 0.9 * mean + 0.1 * grad, 0.98 * square + 0.02 * grad**2
            moments[name][0][rows], moments[name][1][rows] = mean, square
            w[name][rows] -= rate * mean / (np.sqrt(square) + 1e-7)


def _windows_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, WINDOW + 1)


def gather(docs: DataFrame, subwords: Subwords) -> DataFrame:
    """What the model learns from, out of all texts of ``docs``: rows (pair, n) that
    count how often a subword follows a bucket of others, and rows (window) with
    every stretch of subwords, which go on from one text into the next."""
    shared = docs.sparkSession.sparkContext.broadcast(subwords)

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        final = len(shared.value.ranks)
        bucket = batches.mix(np.arange(final + 1)).astype(np.int64) % BUCKETS
        pairs = np.zeros((final + 1) * BUCKETS, np.int64)
        names = ["pair", "n", "window"]
        for batch in arrow:
            for _, texts in batches.chunks(batch.column(0).to_pylist()):
                ids = np.append(final, shared.value.split(split_tokens(texts))[0]).astype(np.int64)
                pairs += np.bincount(ids[1:] * BUCKETS + bucket[ids[:-1]], minlength=len(pairs))
                ids = np.append(ids, np.full(max(WINDOW + 1 - len(ids), 0), final))
                # The last stretch reaches back, so that it is as long as the others.
                at = np.minimum(np.arange(0, len(ids) - 1, WINDOW), len(ids) - 1 - WINDOW)[:, None] + np.arange(WINDOW + 1)
                windows = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * (WINDOW + 1)), pa.array(ids[at].ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.nulls(len(at), pa.int32()), pa.nulls(len(at), pa.int64()), windows], names=names)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(pairs[seen]), pa.nulls(len(seen), pa.list_(pa.int32()))], names=names)

    return docs.select("text").mapInArrow(run, "pair int, n long, window array<int>")


def _continue(windows: DataFrame, w: dict[str, np.ndarray], classes: np.ndarray) -> dict[str, np.ndarray]:
    """Weights after one pass over all windows.

    Every block of up to TASK_WINDOWS goes on from the same weights, in random order.
    The results are averaged row by row, a subword's by how often each task read
    it; Spark adds them up, so only one set of weights reaches the driver.
    """
    spark = windows.sparkSession
    sizes = np.cumsum([0] + [x.size // WIDTH for x in w.values()])
    shared = spark.sparkContext.broadcast((w, classes))
    columns = [f"w{i}" for i in range(WIDTH)]

    def learned_from(held: list[np.ndarray]) -> pa.RecordBatch:
        start, group = shared.value
        own = {name: x.copy() for name, x in start.items()}
        mine = np.random.default_rng(0).permutation(np.concatenate(held))
        steps = -(-len(mine) // BATCH)
        _descend(own, group, np.array_split(mine, steps), np.linspace(0.004, 0.0004, steps))
        read = np.full(sizes[-1], len(mine))
        read[: len(group)] = np.bincount(mine[:, :-1].ravel(), minlength=len(group))
        rows = np.flatnonzero(read)
        values = np.concatenate([x.reshape(-1, WIDTH) for x in own.values()])[rows]
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(read[rows]), *map(pa.array, np.ascontiguousarray(values.T))], names=["row", "read", *columns])

    def learn(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in arrow:
            held.append(_windows_of(batch.column(0)))
            if sum(map(len, held)) >= TASK_WINDOWS:
                yield learned_from(held)
                held = []
        if sum(map(len, held)):
            yield learned_from(held)

    learned = windows.mapInArrow(learn, "row long, read long, " + ", ".join(f"{c} float" for c in columns))
    means = learned.groupBy("row").agg(*((F.sum(F.col(c) * F.col("read")) / F.sum("read")).alias(c) for c in columns)).toArrow()
    table = np.concatenate([x.reshape(-1, WIDTH) for x in w.values()])
    table[means.column("row").to_numpy()] = np.stack([means.column(c).to_numpy() for c in columns], axis=1)
    shared.destroy()
    return {name: table[a:b].reshape(x.shape) for (name, x), a, b in zip(w.items(), sizes[:-1], sizes[1:], strict=True)}


def train(docs: DataFrame, vocabulary: list[bytes], steps: int = 500, seed: int = 5) -> AttentionModel:
    """Fit on all texts of ``docs``: subwords are counted and classed over every
    text, and the network learns from stretches of every part of the corpus.

    It starts on at most ``START_WINDOWS`` stretches, picked by hash, and then goes
    on over all of them in parallel. Without any text, all subwords are about
    equally likely.
    """
    subwords = Subwords.of(vocabulary)
    found = storage.store(gather(docs, subwords))
    pairs = found.where("window is null").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((len(vocabulary) + 1) * BUCKETS)
    table[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    table = table.reshape(-1, BUCKETS)
    classes, counts = _classes(table, seed), table.sum(axis=1) + 0.02
    share = np.log(counts) - np.log(np.bincount(classes, counts, CLASSES)[classes])
    weights = _initial(classes, counts, seed)
    windows = found.where("window is not null").select("window")
    first = _windows_of(windows.orderBy(F.xxhash64("window"), "window").limit(START_WINDOWS).toArrow().column("window"))
    if len(first):
        rng = np.random.default_rng(seed)
        _descend(weights, classes, (first[rng.integers(0, len(first), BATCH)] for _ in range(steps)), np.linspace(0.02, 0.002, steps))
        weights = _continue(windows, weights, classes)
    return AttentionModel(subwords, classes, share.astype(np.float32), weights)


def log_probabilities(model: AttentionModel, words: batches.Words) -> np.ndarray:
    """The natural log-probability of each text."""
    ids, bounds = model.subwords.split(words)
    lengths = np.diff(bounds)
    windows = 1 + np.maximum(-(-(lengths - WINDOW) // STRIDE), 0)
    number = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    begin, end = np.repeat(bounds[:-1], windows) + number * STRIDE, np.repeat(bounds[1:], windows)
    totals = np.zeros(len(begin))
    final = len(model.class_of) - 1
    ones = np.ones(CLASSES, np.float32)
    previous = np.append(final, ids)  # the id before each one; a text begins after an end
    for i in range(0, len(begin), BLOCK_WINDOWS):
        at = begin[i : i + BLOCK_WINDOWS, None] + np.arange(WINDOW)
        scored = at < end[i : i + BLOCK_WINDOWS, None]
        scored[:, : WINDOW - STRIDE] &= number[i : i + BLOCK_WINDOWS, None] == 0
        place = np.flatnonzero(scored)
        target = ids[at.ravel()[place]]
        state = _forward(model.weights, previous[np.minimum(at, len(ids) - 1)])[-1].reshape(-1, WIDTH)[place]
        logits = np.clip(state @ model.weights["out"] + model.weights["bias"], -60, 60)
        own = logits.ravel()[np.arange(0, logits.size, CLASSES) + model.class_of[target]]
        value = own - np.log(np.exp(logits, out=logits) @ ones) + model.log_share[target]
        totals[i : i + BLOCK_WINDOWS] = np.bincount(place // WINDOW, value, len(at))
    return np.add.reduceat(totals, np.cumsum(windows) - windows)


# ---------------------------------------------------------------- scoring


def score(docs: DataFrame, counts: DataFrame, model: AttentionModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known,
    train_tokens, base_score and score, both in log10.

    ``counts`` is the result of ``count_tokens`` over the training texts. Common
    tokens are looked up in a broadcast table of bounded size; the others are
    joined with ``counts``. A null or empty text is an end alone.
    """
    counts = storage.cut_lineage(counts)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    norm = float(np.log10(total + 0.1 * (distinct + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((*batches.most_common(counts, COMMON_TOKENS), model))

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, n, attention = shared.value
        logs = np.log10(np.append(n, 0) + 0.1)
        for batch in arrow:
            for begin, texts in batches.chunks(batch.column(1).to_pylist()):
                words = split_tokens(texts)
                hashes = np.insert(words.hashes, words.bounds[1:], END)
                bounds = words.bounds + np.arange(len(words.bounds))
                found, place = np.unique(hashes, return_inverse=True)
                at = np.minimum(np.searchsorted(tokens, found), max(len(tokens) - 1, 0))
                common = tokens[at] == found if len(tokens) else np.zeros(len(found), bool)
                value, known = np.where(common, logs[at], 0.0)[place], common[place]
                rare = np.flatnonzero(~known)
                offsets = np.searchsorted(rare, bounds).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(begin, len(texts)), pa.array(np.diff(bounds)), pa.array(np.add.reduceat(known.astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(value, bounds[:-1])), pa.array(log_probabilities(attention, words) / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[rare].view(np.int64))),
                ], names=["doc_id", "n_tokens", "common", "common_score", "score", "rare"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, common long, common_score double, score double, rare array<long>"
    rows = storage.cut_lineage(docs.select("doc_id", "text").mapInArrow(run, schema)).withColumn("row", F.monotonically_increasing_id())
    rare = rows.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("rare_score"))
    base = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * F.lit(norm)
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )
