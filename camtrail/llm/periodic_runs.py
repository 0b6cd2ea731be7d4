"""Periodic runs: stretches of a text that repeat the same words over and over.

A run has a period of ``q`` words and at least three periods and 24 words.  All
its words stand in it three times or more, so a word that is rarer than that
within a segment belongs to no run there and splits the segment.  Splitting
makes other words rare; it is repeated until nothing changes.  What survives is
scanned by lag: for windows of 1, 2, 4, 8, ... words, the distance at which a
window comes back is the period of the run it lies in, if that is longer than
half the window and no longer than the window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from camtrail.llm import words as w

MIN_WORDS = 24
MIN_PERIODS = 3

_FIELDS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``begin`` and have ``size`` places."""
    done = np.cumsum(size)
    return np.arange(size.sum()) + np.repeat(begin - (done - size), size)


def segments(word: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges within the given ones in which each word comes often enough to stand in a run."""
    stable = [np.zeros((2, 0), np.int64)]
    while len(begin):
        long = end - begin >= MIN_WORDS
        begin, end = begin[long], end[long]
        segment = np.repeat(np.arange(len(begin)), end - begin)
        at = _spread(begin, end - begin)
        _, place, count = np.unique(segment * (len(word) + 1) + word[at], return_inverse=True, return_counts=True)
        rare = count[place] < MIN_PERIODS
        split = np.zeros(len(begin), bool)
        split[segment[rare]] = True
        stable.append(np.stack([begin[~split], end[~split]]))
        left = split[segment] & ~rare
        joined = left[1:] & left[:-1] & (segment[1:] == segment[:-1])
        begin = at[left & np.append(True, ~joined)[: len(at)]]
        end = at[left & np.append(~joined, True)[: len(at)]] + 1
    return tuple(np.concatenate(stable, axis=1))


def runs(word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start and period.

    ``word`` numbers the words of all texts from 0; ``first[r]:first[r + 1]``
    are those of text ``r``.
    """
    begin, end = segments(word, first[:-1], first[1:])
    # Segments are laid end to end, each closed by a word of its own that nothing equals.
    size = end - begin + 1
    at = _spread(begin, size)
    name = np.append(word, 0)[at]
    closed = np.cumsum(size) - 1
    name[closed] = len(word) + np.arange(len(closed))
    found, window = [np.zeros((3, 0), np.int64)], 1
    while len(name) and MIN_PERIODS * window < 2 * size.max():
        order = np.argsort(name, kind="stable")
        again = name[order[1:]] == name[order[:-1]]
        back = np.zeros(len(name), np.int64)  # distance to the next equal window
        back[order[:-1][again]] = np.diff(order)[again]
        back[(2 * back <= window) | (back > window)] = 0
        edge = np.flatnonzero(np.diff(back, prepend=0, append=0))
        low, high = edge[:-1], edge[1:]
        low, high = (x[back[low] > 0] for x in (low, high))
        period = back[low]
        length = high - low - 1 + window + period
        enough = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([at[low], length, period])[:, enough])
        # A window twice as wide is a pair of these; windows that never come back need no partner.
        number = np.zeros(len(name), np.int64)
        number[order] = np.cumsum(np.append(0, ~again)[: len(name)])
        name = number[:-window] * (len(name) + 1) + number[window:] if len(name) > window else number[:0]
        window *= 2
    found = np.concatenate(found, axis=1)
    return found[:, np.lexsort((found[2], found[0]))]


def _joined(words: w.Words, keep: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single blanks."""
    start, row = words.start[keep], words.row[keep]
    size = words.end[keep] - start
    blank = np.append(row[1:] == row[:-1], False)[: len(row)]  # one follows each word but a text's last
    size += blank
    data = np.append(words.data, np.uint8(0x20))[_spread(start, size)]
    data[(np.cumsum(size) - 1)[blank]] = 0x20
    ends = np.cumsum(np.bincount(row, weights=size, minlength=len(words.first) - 1))
    offsets = np.append(0, ends).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def _collapse(texts: pa.Array) -> pa.StructArray:
    words = w.split_words(texts, w.NOT_BLANK)
    start, length, period = runs(np.unique(words.hash, return_inverse=True)[1], words.first)
    repeated = w.covered(start + period, length - period, len(words.hash))
    offsets = np.searchsorted(start, words.first)
    found = w.struct({"start": start - words.first[words.row[start]], "length": length, "period": period})
    return w.struct({"runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found),
                     "collapsed": _joined(words, ~repeated)})


def periodic_runs(text: Column) -> Column:
    """``runs`` of each text (start, length and period in words) and the text ``collapsed`` to one period of each.

    A run cannot be made longer at either end, and its period is the smallest.
    Runs go by start and period.  A word goes from ``collapsed`` when it stands
    in any run after that run's first period; the words left are joined by
    single blanks.  Null and empty texts have no runs and an empty text.
    """
    @F.arrow_udf(_FIELDS)
    def collapse(texts: pa.Array) -> pa.Array:
        parts = [_collapse(part) for (part,) in w.slices(texts)]
        return pa.concat_arrays(parts) if parts else _collapse(texts)

    return collapse(text.cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one of shorter
    period.  Without a run its four columns are null.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*")
    # Compared exactly, as a fraction: length / period against length / period.
    best = F.reduce("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), lambda top, r: F.when(
        top.isNull() | (r["length"] * top["period"] > top["length"] * r["period"]), r).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.*", F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
