"""Find credentials in texts, by their form and by how random they look.

Three patterns find assignments such as ``token = "..."``, access keys and long
hexadecimal strings. Beyond them, every long run of identifier characters is
scored by two character Markov models, one of random strings and one of
ordinary identifiers; a run that the first explains much better is a secret
too. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.batches import sample_texts

#: Kinds in the order in which spans with equal starts are listed.
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_VALUE = 6
LEAST_RATIO = 0.7
BACK_OFF = 5.0
SPAN = "struct<start:int,rank:int,end:int,kind:string>"
CODES = 128


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from labelled strings.

    ``samples`` has ``token`` and ``random`` (true for random strings). The
    value for characters a, b stands at 128 a + b and says how much likelier b
    follows a in random strings than in ordinary identifiers. Rare pairs lean on
    how frequent b is alone; characters in no sample, and all pairs if there are
    no samples, give 0. Only pair counts, at most 2 x 128 x 128 rows, reach
    the driver.
    """
    token = F.col("token")
    samples = samples.where(token.rlike("^[A-Za-z0-9+/_=-]{2,}$"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: F.substr(token, i, F.lit(2)))
    counts = samples.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect()
    seen = {(bool(row["random"]), row["pair"]): row["count"] for row in counts}
    after: Counter = Counter()
    single: Counter = Counter()
    for (random, pair), n in seen.items():
        after[random, pair[0]] += n
        single[random, pair[1]] += n
        single[random] += n
    ratios = [0.0] * (CODES * CODES)
    letters = sorted({c for _, pair in seen for c in pair})
    for a in letters:
        for b in letters:
            alone = [(single[kind, b] + 0.5) / (single[kind] + 0.5 * len(letters)) for kind in (True, False)]
            chance = [(seen.get((kind, a + b), 0) + BACK_OFF * p) / (after[kind, a] + BACK_OFF) for kind, p in zip((True, False), alone, strict=True)]
            ratios[CODES * ord(a) + ord(b)] = round(math.log(chance[0] / chance[1]), 4)
    return ratios


def _spans(text: Column, found: Column, pattern: str, kind: str, rank: int, good) -> Column:
    """Where the matches ``found`` stand in the text, as far as they are ``good``.

    The texts between matches and the matches add up to the whole text, which
    gives each match's place in characters.
    """
    def step(held: Column, pair: Column) -> Column:
        start = held["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        spans = F.when(good(pair["match"]), F.concat(held["spans"], F.array(span))).otherwise(held["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(F.exists(found, good), placed).otherwise(none)


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``docs`` with base_spans and spans: arrays of (start, rank, end, kind) in
    order of start, then kind. Positions count characters; ends are exclusive.

    base_spans are those of the three patterns; spans adds the random-looking
    strings outside them. Null and empty texts have none. Existing columns of
    these names are replaced.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def looks_random(token: Column) -> Column:
        # Each pair counts once, so that a line of dashes proves nothing.
        pairs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: F.substr(token, i, F.lit(2))))
        place = lambda pair: F.ascii(pair) * CODES + F.ascii(F.substr(pair, F.lit(2), F.lit(1)))
        total = F.aggregate(pairs, F.lit(0.0), lambda s, pair: s + F.get(table, place(pair)))
        return total >= LEAST_RATIO * (F.length(token) - 1)

    kinds = [
        (ASSIGN, ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= LEAST_VALUE),
        (ACCESS, ACCESS_KEY, lambda m: F.lit(True)),
        (HEX, HEX_STRING, lambda m: F.lit(True)),
        (RANDOM, IDENTIFIER, looks_random),
    ]
    found = docs.select("*", *(F.regexp_extract_all(source, F.lit(p), F.lit(0)).alias(f"_{kind}") for kind, p, _ in kinds))
    spans = [_spans(source, F.col(f"_{kind}"), p, kind, rank, good).alias(f"_{kind}") for rank, (kind, p, good) in enumerate(kinds)]
    kept = [F.col(c) for c in docs.columns if c not in ("base_spans", "spans")]
    found = found.select(*kept, F.array_sort(F.concat(*spans[:3])).alias("base_spans"), spans[3].alias("_random"))
    apart = F.filter("_random", lambda r: ~F.exists("base_spans", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return found.select(*kept, "base_spans", F.array_sort(F.concat("base_spans", apart)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by a mark; overlapping spans by one."""
    def step(held: Column, span: Column) -> Column:
        before = F.substr(text, held["at"] + 1, span["start"] - held["at"])
        parts = F.when(span["start"] >= held["at"], F.concat(held["parts"], F.array(before, F.lit(mark)))).otherwise(held["parts"])
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(held: Column) -> Column:
        return F.concat(F.array_join(held["parts"], ""), F.substr(text, held["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def labelled_samples(docs: DataFrame, max_texts: int = 500, max_strings: int = 10_000) -> DataFrame:
    """Training strings: digests written in base 64, hexadecimal and capitals as
    random ones; the distinct words of at most ``max_texts`` texts (picked by a hash of
    the text), alone and joined to names, as ordinary ones."""
    sample = sample_texts(docs, max_texts)
    for pattern in (ASSIGNMENT, ACCESS_KEY, HEX_STRING):
        sample = sample.select(F.regexp_replace("text", pattern, " ").alias("text"))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))
    ordinary = sample.select(F.explode(words).alias("word")).distinct().select(F.explode(F.array(
        "word", F.concat(F.lower("word"), F.lit("_"), F.lower("word")), F.concat(F.lower("word"), F.initcap("word")),
        F.concat(F.lower("word"), F.lit("-"), F.lower("word")), F.concat(F.lit("/"), F.lower("word"), F.lit("/"), F.lower("word")),
    )).alias("token"), F.lit(False).alias("random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    written = F.array(F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/", "-_"), digest, F.upper(F.substr(F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", ""), F.lit(1), F.lit(20))))
    random = docs.sparkSession.range(max_strings).select(F.explode(written).alias("token"), F.lit(True).alias("random"))
    return ordinary.unionByName(random)
