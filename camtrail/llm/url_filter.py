"""URL filter: host rules decide first, character language models judge the rest.

Two smoothed Markov models, one of accepted and one of rejected URLs, give each
URL a log-likelihood difference per character.  Both are variable in order: a
character is predicted from the two before it, from one or from none, each
order backed by the next lower one according to how much it has seen.  The
threshold is the one that separates held-out labelled URLs best.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camtrail.llm.spans import let
from camtrail.sources.tables import table_path

# Host and path prefix, and what to do with URLs under them.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# A URL with one of these words between other characters than letters is a rejected sample.
REJECTED_WORDS = ("adult", "casino", "escort", "gambling", "jackpot", "malware", "phishing", "pills", "poker", "porn",
                  "replica", "sex", "slots", "spam", "viagra", "warez", "xxx")

# Symbols of the models: letters, one for all digits, common marks, one for anything else.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_?=&%"
_N = len(ALPHABET) + 1
BACKING = 8.0         # weight of the lower order in each prediction
HELD_OUT = 5          # one labelled URL in this many only sets the threshold
STEP = 0.02           # resolution of the threshold
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty for null and for texts without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], _UPPER, _LOWER), parts[1]


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule whose host is this one or a parent domain and whose path begins this one, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, prefix = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + prefix)
        found = F.when(fits, rule).otherwise(found)
    return found


def _symbols(url: Column) -> Column:
    """Numbers of the symbols of a URL, without its scheme."""
    plain = F.translate(F.regexp_replace(url, r"^[^:/]*+://", ""), _UPPER + "123456789", _LOWER + "0" * 9)
    return F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _triples(url: Column) -> Column:
    """Each symbol with the two before it as one number; a URL begins after two symbols of no meaning."""
    return let(F.concat(F.array(F.lit(0), F.lit(0)), _symbols(url)), lambda s: F.zip_with(
        F.zip_with(F.slice(s, F.lit(1), F.size(s) - 2), F.slice(s, F.lit(2), F.size(s) - 2), lambda a, b: a * _N + b),
        F.slice(s, F.lit(3), F.size(s)), lambda ab, c: ab * _N + c))


def _predictions(counts: np.ndarray) -> np.ndarray:
    """Chance of each symbol after each pair, from counts of triples, backed by the lower orders."""
    chance = np.full(_N, 1 / _N)
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        chance = (seen + BACKING * chance) / (seen.sum(-1, keepdims=True) + BACKING)
    return chance


def difference(url: Column, model: np.ndarray) -> Column:
    """Log-likelihood difference per character; positive for URLs that look accepted, 0 for empty ones."""
    # Whole hundredths keep the table short.
    table = F.split(F.lit(",".join(map(str, np.rint(model * 100).astype(int)))), ",").cast("array<int>")
    return F.coalesce(let(_triples(url), lambda t: F.aggregate(
        t, F.lit(0), lambda total, x: total + F.get(table, x)) / F.greatest(F.size(t), F.lit(1)) / 100), F.lit(0.0))


def train(samples: DataFrame, url: str = "url", accepted: str = "accepted") -> tuple[np.ndarray, float]:
    """Table of log-likelihood differences by symbol triple, and the threshold to accept from.

    ``samples`` has a URL and a flag per row; rows with nulls are left out.
    All of them are used, one in ``HELD_OUT`` for the threshold.  Without
    samples of both kinds every URL is accepted.
    """
    rows = samples.select(F.col(url).alias("url"), F.col(accepted).alias("accepted")).dropna()
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    counts = np.zeros((2, _N ** 3))
    for r in (rows.filter(~held_out).select("accepted", F.explode(_triples(F.col("url"))).alias("triple"))
              .groupBy("accepted", "triple").count().toLocalIterator()):  # at most one number per flag and triple
        counts[int(r["accepted"]), r["triple"]] = r["count"]
    rejected, accepted_ = (_predictions(c.reshape(_N, _N, _N)) for c in counts)
    model = np.log(accepted_ / rejected).ravel()
    levels = (rows.filter(held_out)
              .groupBy("accepted", F.floor(difference(F.col("url"), model) / STEP).alias("level")).count().collect())
    kinds = [{r["level"]: r["count"] for r in levels if r["accepted"] == k} for k in (False, True)]
    if not counts.any(1).all() or not all(kinds):
        return model, -np.inf

    def right(level: int) -> float:  # balanced accuracy, near ones to zero first
        low, high = (sum(n for x, n in k.items() if (x >= level) == flag) / sum(k.values())
                     for k, flag in zip(kinds, (False, True)))
        return low + high

    candidates = sorted({x for k in kinds for x in k} | {0}, key=abs)
    return model, max(candidates, key=right) * STEP


def judged(pages: DataFrame, model: np.ndarray, threshold: float, rules: dict = RULES, url: str = "url") -> Column:
    """Column for ``pages``: ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    The rule's verdict holds where one fits.  Null URLs and those without a
    host are judged by the models alone, like any text; an empty one scores 0.
    """
    address = F.col(url).cast("string")
    host, path = host_and_path(address)

    def verdict(x: Column) -> Column:
        by_model = F.when(x.score >= F.lit(float(threshold)), "allow").otherwise("block")
        for rule, action in rules.items():
            by_model = F.when(x.rule == rule, action).otherwise(by_model)
        return F.struct(x.host.alias("host"), x.path.alias("path"), x.rule.alias("rule"), x.score.alias("score"),
                        by_model.alias("verdict"))

    return let(F.struct(host.alias("host"), path.alias("path"), matching_rule(host, path, list(rules)).alias("rule"),
                        difference(address, model).alias("score")), verdict)


def labelled_urls(pages: DataFrame, url: str = "url") -> DataFrame:
    """Training samples from all pages: ``url``, and ``accepted`` unless it has a word of ``REJECTED_WORDS``."""
    rejected = rf"(?i)(?<![a-z])(?:{'|'.join(REJECTED_WORDS)})(?![a-z])"
    return pages.select(F.col(url).alias("url"), (~F.col(url).rlike(rejected)).alias("accepted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page, by models trained on all of them."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    model, threshold = train(labelled_urls(pages))
    return (pages.select("page_id", judged(pages, model, threshold).alias("j"))
            .select("page_id", "j.host", "j.path", "j.rule", "j.verdict", "j.score"))
