"""Secrets: passwords, keys and tokens in texts.

Assignments, access keys and long hexadecimal runs are found by pattern.  Other
long tokens are compared with two models of neighbouring characters, both trained
on labelled samples: one on random keys, the other on the long tokens of all
documents, paths and identifiers included.  A token is a secret when the first
model explains it much better.  Keys in one case draw from fewer characters than
keys in both, so each of the two kinds has its own pair of models.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camtrail.llm import spans as sp
from camtrail.sources.tables import table_path

# Kind, pattern, group that holds the secret, least length of that group.
# Most places in a text are ruled out by two letters, before any name is tried.
PATTERNS = [
    ("assign", r"""(?=[pPsStTaA][aAeEoOpP])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]++", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
]
# Listed one by one, characters are looked up in one table; ranges are tried in turn.
_KEY = f"[{string.ascii_letters}{string.digits}+/_=-]"
TOKEN = f"(?<!{_KEY}){_KEY}{{20,}}+"
SAMPLE = f"(?<!{_KEY}){_KEY}{{12,}}+"
MIN_RATIO = 0.3   # mean log-likelihood ratio per character from which a token is a secret
PRIOR = 50.0      # samples that the uniform distribution counts as
UNSEEN = 0.3      # share of the random model in that of ordinary tokens, however many samples there are
ALONE = 1000.0    # samples that a character's own frequency counts as in random keys, whatever comes before it
KEYS = 2000       # random keys of each kind to train on
_FIRST, _SYMBOLS = 33, 94  # printable ASCII without the blank
_ALPHANUMERIC = np.array([chr(_FIRST + i).isalnum() for i in range(_SYMBOLS)])


def _pairs(token: Column, folded: Column) -> Column:
    """Number of each pair of neighbouring characters; ``folded`` tokens count in lower case, by numbers of their own."""
    letters = F.split(F.when(folded, F.lower(token)).otherwise(token), "")
    codes = F.transform(F.filter(letters, lambda c: c != ""), lambda c: F.ascii(c) - _FIRST)
    return F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes)),
                      lambda a, b: a * _SYMBOLS + b + F.when(folded, _SYMBOLS ** 2).otherwise(0))


def _one_case(token: Column) -> Column:
    return ~token.rlike("[a-z].*[A-Z]|[A-Z].*[a-z]")


def random_keys(spark: SparkSession, n: int = KEYS) -> DataFrame:
    """Training samples of secrets: ``n`` made-up keys in both cases and ``n`` in one case, from digests of numbers."""
    numbers = spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("hex"))
    both = F.translate(F.base64(F.unhex("hex")), "+/=", "")
    # Digits to the base of 36, without the first two of each number, which are not evenly spread.
    one = F.concat(*[F.substring(F.conv(F.substring("hex", 1 + 15 * i, 15), 16, 36), 3, 20) for i in range(4)])
    return numbers.select(F.explode(F.array(both, F.lower(one))).alias("token"), F.lit(True).alias("random"))


def train(samples: DataFrame, token: str = "token", random: str = "random") -> np.ndarray:
    """Log-likelihood ratio of each pair of characters, random strings against ordinary tokens.

    ``samples`` has a token and a flag per row.  Ordinary tokens train both the
    models that keep the case and those that do not, random ones those of their kind.
    Tokens may hold printable ASCII only; others and nulls are left out.  Pairs with a
    character other than a letter or digit tell nothing, and no pair's ratio grows with the
    number of samples that lack it.
    """
    tokens = samples.select(F.col(token).alias("token"), F.col(random).alias("random")).filter(
        F.col("token").rlike(r"^[\x21-\x7E]{2,}$") & F.col("random").isNotNull())
    kinds = F.when(F.col("random"), F.array(_one_case(F.col("token")))).otherwise(F.array(F.lit(False), F.lit(True)))
    pairs = tokens.withColumn("folded", F.explode(kinds)).select("random", F.explode(_pairs(F.col("token"), F.col("folded"))).alias("pair"))
    counts = np.zeros((2, 2 * _SYMBOLS ** 2))
    for r in pairs.groupBy("random", "pair").count().toLocalIterator():  # at most one number per pair and label
        counts[int(r["random"]), r["pair"]] = r["count"]
    ordinary, drawn = counts.reshape(2, 2, _SYMBOLS, _SYMBOLS)
    every = np.where(_ALPHANUMERIC, 1 / _ALPHANUMERIC.sum(), 0)
    alone = (drawn.sum(1, keepdims=True) + PRIOR * every) / (drawn.sum((1, 2), keepdims=True) + PRIOR)
    keys = (drawn + ALONE * alone) / (drawn.sum(2, keepdims=True) + ALONE)
    learned = (ordinary + PRIOR / _SYMBOLS) / (ordinary.sum(2, keepdims=True) + PRIOR)
    telling = _ALPHANUMERIC[:, None] & _ALPHANUMERIC
    keys = np.where(telling, keys, 1.0)
    return np.where(telling, np.log(keys / ((1 - UNSEEN) * learned + UNSEEN * keys)), 0.0).ravel()


def log_ratio(token: Column, model: np.ndarray) -> Column:
    """Mean log-likelihood ratio of a token's pairs of characters."""
    ratios = F.split(F.lit(",".join(f"{x:.2f}" for x in model)), ",").cast("array<double>")
    return sp.let(_pairs(token, _one_case(token)), lambda pairs: F.aggregate(
        pairs, F.lit(0.0), lambda total, p: total + F.get(ratios, p)) / F.greatest(F.size(pairs), F.lit(1)))


def by_pattern(text: Column) -> Column:
    """Spans that the patterns find; their ``value`` is the secret itself."""
    def long_enough(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        return F.filter(sp.spans(text, kind, rank, pattern, group), lambda s: F.length(s["value"]) >= least)

    return sp.gathered(*[long_enough(rank, *p) for rank, p in enumerate(PATTERNS)])


def ordinary_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Training samples from all documents: the long tokens that are left without what the patterns find."""
    rest = F.col(text).cast("string")
    for _, pattern, *_ in PATTERNS:
        rest = F.regexp_replace(rest, pattern, " ")
    return docs.select(F.explode(F.regexp_extract_all(rest, F.lit(SAMPLE), F.lit(0))).alias("token"),
                       F.lit(False).alias("random"))


def trained_on(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The models for a corpus: its own ordinary tokens against random keys."""
    return train(ordinary_tokens(docs, text).union(random_keys(docs.sparkSession)))


def secrets(text: Column, model: np.ndarray) -> Column:
    """Array of spans with a secret in each text: those found by pattern, and ``random`` tokens.

    A random token has 20 characters or more, a digit and a letter, and does
    not overlap a span found by pattern.  A null or empty text has none.
    """
    def all_spans(base: Column) -> Column:
        tokens = F.filter(sp.spans(text, "random", len(PATTERNS), TOKEN), lambda s: s["value"].rlike(
            "[0-9].*[A-Za-z]|[A-Za-z].*[0-9]") & (log_ratio(s["value"], model) >= MIN_RATIO))
        return sp.let(F.struct(base.alias("base"), sp.gathered(tokens).alias("tokens")), lambda f: F.concat(
            f.base, F.filter(f.tokens, lambda t: ~F.exists(f.base, lambda b: (b.start < t.end) & (t.start < b.end)))))

    return sp.let(by_pattern(text), all_spans)


def without_secrets(docs: DataFrame, text: str = "text", mask: str = "[REMOVED]") -> DataFrame:
    """The rows of ``docs`` with every secret in their texts replaced by ``mask``."""
    found = secrets(F.col(text).cast("string"), trained_on(docs, text))
    # The secret of an assignment ends its span; the name before it stays.
    values = F.transform(found, lambda s: F.struct((s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end")))
    return docs.withColumn(text, sp.masked(F.col(text).cast("string"), values, mask))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = docs.select("doc_id", secrets(F.col("text"), trained_on(docs)).alias("found"))
    base = F.filter("found", lambda s: s["rank"] < len(PATTERNS))
    return found.select(
        "doc_id", *[sp.count(F.col("found"), k).alias(f"n_{k}") for k, *_ in PATTERNS],
        F.sha2(sp.joined(base), 256).alias("base_sha256"), sp.joined(F.col("found")).alias("spans"))
