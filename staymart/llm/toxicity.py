"""Toxicity scores from a bidirectional gated recurrent network.

A text is read as overlapping windows of words. Each word enters the network as
a few numbers: how strongly the word itself, and the character n-grams in it,
are tied to toxic texts. A gated recurrent unit reads each window forwards and
another backwards, attention pools their states, and a logistic unit scores the
window. A text's score is that of its worst window, so one insult in a very
long text counts.

The model is trained with numpy on a bounded sample of labelled texts. Since
labels belong to texts and not to windows, training alternates between picking
each text's worst window and fitting the network to the picked ones.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField

from staymart.llm import batches

WINDOW, STRIDE = 16, 12
LONGEST = 24
HIDDEN = 8
BUCKET_BITS = 18
GRAM_LENGTHS = (3, 4, 5, 6, 7)
INPUTS = 2 * (1 + len(GRAM_LENGTHS)) + 1
BLOCK_WINDOWS = 16_384
FOLDS = 4
SPREAD = np.arange(101, 121, 2, np.uint64) * batches.BASE  # one odd factor for each length


@dataclass
class ToxicityModel:
    """``ties`` holds, for each bucket of words or n-grams, how far its share
    of toxic texts lies above the average, in standard deviations."""

    ties: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)


# ------------------------------------------------------------------ inputs


def _short_words(words: batches.Words) -> batches.Words:
    """Words of at most LONGEST characters: longer ones, such as clauses written
    without spaces, give way to pieces that overlap by all but one character of
    the longest n-gram, so that every n-gram stands in one of them."""
    lengths, step = words.ends - words.starts, LONGEST - GRAM_LENGTHS[-1] + 1
    pieces = np.where(lengths > LONGEST, -(-(lengths - LONGEST) // step) + 1, 1)
    ends = np.cumsum(pieces)
    if len(ends) == 0 or ends[-1] == len(lengths):
        return words
    starts = np.repeat(words.starts, pieces) + step * (np.arange(ends[-1]) - np.repeat(ends - pieces, pieces))
    stops = np.minimum(starts + LONGEST, np.repeat(words.ends, pieces))
    hashes, cut = np.repeat(words.hashes, pieces), np.repeat(pieces, pieces) > 1
    total = np.zeros(cut.sum(), np.uint64)
    for i in range(LONGEST):
        at = starts[cut] + i
        total = np.where(at < stops[cut], total * batches.BASE + batches.character_hashes()[words.codes[np.minimum(at, len(words.codes) - 1)]], total)
    hashes[cut] = batches.mix(total)
    return batches.Words(words.codes, starts, stops, hashes, np.append(0, ends)[words.bounds])


def _distinct_words(texts: list[str]) -> tuple[batches.Words, np.ndarray, list[np.ndarray]]:
    """Words of the texts, each one's place among the distinct ones, and the
    distinct words' buckets: the word's own, then one array per n-gram length
    with a row per word (-1 where the word is too short)."""
    words = _short_words(batches.split_words([t.lower() for t in texts]))
    distinct, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    shift = np.uint64(64 - BUCKET_BITS)
    buckets = [(distinct >> shift).astype(np.int32)[:, None]]
    starts, lengths = words.starts[first], (words.ends - words.starts)[first]
    width = int(lengths.max(initial=0))
    at = np.minimum(starts[:, None] + np.arange(width), max(len(words.codes) - 1, 0))
    characters = batches.character_hashes()[words.codes[at]]
    total = np.zeros((len(distinct), width), np.uint64)
    for gram in range(1, GRAM_LENGTHS[-1] + 1):
        if gram <= width:  # each n-gram's hash extends that of the next shorter one
            total = total[:, : width - gram + 1] * batches.BASE + characters[:, gram - 1 :]
        if gram in GRAM_LENGTHS:
            found = ((total * SPREAD[gram]) >> shift).astype(np.int32)
            found[np.arange(total.shape[1]) + gram > lengths[:, None]] = -1
            buckets.append(found if width else np.full((len(distinct), 1), -1, np.int32))
    return words, place, buckets


def _inputs(buckets: list[np.ndarray], ties: np.ndarray) -> np.ndarray:
    """Per distinct word: the strongest and the mean tie at each level."""
    columns = [np.ones(len(buckets[0]))]
    for found in buckets:
        values = np.where(found >= 0, ties[found], 0.0)
        columns += [values.max(axis=1), values.sum(axis=1) / np.maximum((found >= 0).sum(axis=1), 1)]
    return np.stack(columns, axis=1).astype(np.float32)


def _with_blank(inputs: list[np.ndarray]) -> np.ndarray:
    """The inputs one below the other, then those of a missing word."""
    return np.vstack([*inputs, np.zeros((1, INPUTS), np.float32)])


def _windows(words: batches.Words, place: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows as rows of word places, ``blank`` beyond a text's
    end, and bounds of each text's windows. Every text has at least one."""
    counts = np.diff(words.bounds)
    windows = 1 + np.maximum(-(-(counts - WINDOW) // STRIDE), 0)
    bounds = np.concatenate([[0], np.cumsum(windows)])
    begin = (np.arange(bounds[-1]) - np.repeat(bounds[:-1], windows)) * STRIDE + np.repeat(words.bounds[:-1], windows)
    at = begin[:, None] + np.arange(WINDOW)
    padded = np.append(place, blank)
    return padded[np.where(at < np.repeat(words.bounds[1:], windows)[:, None], at, len(place))], bounds


# ----------------------------------------------------------------- network


def _new_weights(seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = {"attention": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.full(1, -2.0)}
    for way in ("forward", "backward"):
        weights[f"{way} input"] = rng.normal(0, 0.3, (INPUTS, 3 * HIDDEN))
        weights[f"{way} state"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _run_unit(gates: np.ndarray, state_weights: np.ndarray, order: range, tape: list | None) -> np.ndarray:
    """States after each word. ``gates``: word, window, update/reset/candidate."""
    h = np.zeros((gates.shape[1], HIDDEN), np.float32)
    states = np.empty((len(gates), *h.shape), np.float32)
    for t in order:
        ur = _sigmoid(gates[t, :, : 2 * HIDDEN] + h @ state_weights[:, : 2 * HIDDEN])
        update, reset = ur[:, :HIDDEN], ur[:, HIDDEN:]
        candidate = np.tanh(gates[t, :, 2 * HIDDEN :] + (reset * h) @ state_weights[:, 2 * HIDDEN :])
        if tape is not None:
            tape.append((t, h, update, reset, candidate))
        h = h + update * (candidate - h)
        states[t] = h
    return states


def _window_logits(weights: dict[str, np.ndarray], inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A logit for each window. ``inputs`` has a row per distinct word."""
    gates = [inputs @ weights[f"{way} input"] for way in ("forward", "backward")]
    logits = np.empty(len(windows), np.float32)
    for i in range(0, len(windows), BLOCK_WINDOWS):
        part = windows[i : i + BLOCK_WINDOWS].T
        logits[i : i + BLOCK_WINDOWS] = _pooled(weights, gates[0][part], gates[1][part], None, None)[0]
    return logits


def _pooled(weights, forward, backward, forward_tape, backward_tape) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    steps = len(forward)
    states = np.concatenate([
        _run_unit(forward, weights["forward state"], range(steps), forward_tape),
        _run_unit(backward, weights["backward state"], range(steps - 1, -1, -1), backward_tape),
    ], axis=2)
    heed = np.exp(np.clip(states @ weights["attention"], -30, 30))
    heed /= heed.sum(axis=0)
    return (heed * (states @ weights["out"])).sum(axis=0) + weights["bias"][0], states, heed


def _gradients(weights: dict[str, np.ndarray], inputs: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean logistic loss. ``inputs``: word, window, input."""
    tapes: dict[str, list] = {"forward": [], "backward": []}
    gates = {way: inputs @ weights[f"{way} input"] for way in tapes}
    logits, states, heed = _pooled(weights, gates["forward"], gates["backward"], tapes["forward"], tapes["backward"])
    error = (_sigmoid(logits) - target) / len(target)
    values = states @ weights["out"]
    attention_error = heed * (values - (heed * values).sum(axis=0)) * error
    grads = {
        "bias": error.sum(keepdims=True),
        "out": np.einsum("tnh,tn->h", states, heed * error),
        "attention": np.einsum("tnh,tn->h", states, attention_error),
    }
    state_error = (heed * error)[..., None] * weights["out"] + attention_error[..., None] * weights["attention"]
    for side, (way, tape) in enumerate(tapes.items()):
        u = weights[f"{way} state"]
        du, dgates = np.zeros_like(u), np.empty_like(gates[way])
        dh = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        for t, h, update, reset, candidate in reversed(tape):
            dh = dh + state_error[t][:, side * HIDDEN : (side + 1) * HIDDEN]
            dcandidate = dh * update * (1 - candidate**2)
            dheld = dcandidate @ u[:, 2 * HIDDEN :].T
            dur = np.concatenate([dh * (candidate - h) * update * (1 - update), dheld * h * reset * (1 - reset)], axis=1)
            dgates[t] = np.concatenate([dur, dcandidate], axis=1)
            du[:, : 2 * HIDDEN] += h.T @ dur
            du[:, 2 * HIDDEN :] += (reset * h).T @ dcandidate
            dh = dh * (1 - update) + dheld * reset + dur @ u[:, : 2 * HIDDEN].T
        grads[f"{way} state"] = du
        grads[f"{way} input"] = np.einsum("tni,tng->ig", inputs, dgates, optimize=True)
    return grads


# ---------------------------------------------------------------- training


def _ties(seen: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    return np.clip((bad - share * seen) / np.sqrt(seen * share * (1 - share) + 1) / 4, -3, 3).astype(np.float32)


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 3, steps: int = 100, batch: int = 256, seed: int = 7) -> ToxicityModel:
    """Train on labelled texts. Without texts of both kinds, every score is
    near the only label seen, or near 0 without any.

    While the network is trained, each text's inputs come from the ties found
    in the other folds, so that it learns how far ties hold for new texts.
    """
    toxic = np.asarray(toxic, np.float32)
    share = float(toxic.mean()) if len(toxic) else 0.0
    seen, bad = np.zeros((2, FOLDS, 1 << BUCKET_BITS), np.float32)
    for begin, part in batches.chunks(texts):
        words, place, buckets = _distinct_words(part)
        size = len(buckets[0])
        pairs = np.unique(words.text_of_word() * size + place) if size else np.zeros(0, np.int64)
        ends = np.searchsorted(pairs, np.arange(len(part) + 1) * size)
        for i in range(len(part)):
            of_text = pairs[ends[i] : ends[i + 1]] - i * size
            found = np.unique(np.concatenate([b[of_text].ravel() for b in buckets]))
            found = found[found >= 0]
            seen[(begin + i) % FOLDS, found] += 1
            bad[(begin + i) % FOLDS, found] += toxic[begin + i]
    all_seen, all_bad = seen.sum(axis=0), bad.sum(axis=0)
    model = ToxicityModel(_ties(all_seen, all_bad, share), _new_weights(seed))
    if share in (0.0, 1.0):
        model.weights["out"][:] = 0
        model.weights["bias"][:] = -9 if share == 0 else 9
        return model
    ties = [_ties(all_seen - seen[f], all_bad - bad[f], share) for f in range(FOLDS)]
    known = []
    for begin, part in batches.chunks(texts):  # n-grams are found again rather than held for all texts
        words, place, buckets = _distinct_words(part)
        place = place + len(buckets[0]) * ((begin + words.text_of_word()) % FOLDS)
        known.append((*_windows(words, place, len(buckets[0]) * FOLDS), _with_blank([_inputs(buckets, t) for t in ties])))
    rng = np.random.default_rng(seed)
    moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in model.weights.items()}
    step = 0
    for turn in range(rounds):
        picked = []
        for windows, bounds, inputs in known:
            logits = _window_logits(model.weights, inputs, windows) if turn else inputs[:, 1:].max(axis=1)[windows].max(axis=1)
            worst = np.maximum.reduceat(logits, bounds[:-1])
            first = np.flatnonzero(logits == np.repeat(worst, np.diff(bounds)))
            picked.append(inputs[windows[first[np.searchsorted(first, bounds[:-1])]]])
        sample = np.concatenate(picked).transpose(1, 0, 2)
        for _ in range(steps):
            step += 1
            chosen = rng.integers(0, sample.shape[1], batch)
            for name, grad in _gradients(model.weights, sample[:, chosen], toxic[chosen]).items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                model.weights[name] -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 4000) -> ToxicityModel:
    """Fit on at most ``max_texts`` labelled documents, picked by a hash of
    their id. Rows without text, id or label are left out. One task trains the
    network, so that the driver holds only the finished model.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1).
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    usable = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_texts)
    rows = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")

    known = to_arrow_schema(rows.schema)

    def learn(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches([batch.cast(known) for batch in arrow], known).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        model = fit(found.column("text").to_pylist(), found.column("toxic").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    learned = rows.repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(learned["model"]) if learned else fit([], np.zeros(0))


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text", name: str = "score") -> DataFrame:
    """Columns ``keep`` with the score (named ``name``), 0 to 1, of each row's whole text. A
    null, empty or wordless text gets the score of an empty window."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str]) -> list:
        words, place, buckets = _distinct_words(texts)
        inputs = _with_blank([_inputs(buckets, shared.value.ties)])
        windows, bounds = _windows(words, place, len(inputs) - 1)
        worst = np.maximum.reduceat(_window_logits(shared.value.weights, inputs, windows), bounds[:-1])
        return [_sigmoid(worst.astype(np.float64))]

    return batches.map_texts(docs, keep, text, [StructField(name, DoubleType())], work)
