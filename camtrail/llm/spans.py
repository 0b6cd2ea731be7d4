"""Places of regular-expression matches in a text column, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40  # characters kept before and after a match
_BLOCK = 256

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,before:string,after:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def running_total(numbers: Column) -> Column:
    """Sums of an int array up to and including each element, by way of block sums."""
    def within(c: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(c.n) / _BLOCK).cast("int")),
                             lambda b: _sum(F.slice(c.n, b * _BLOCK + 1, _BLOCK)))
        return let(F.struct(c.n.alias("n"), blocks.alias("blocks")), lambda d: let(
            F.struct(d.n.alias("n"), F.transform(d.blocks, lambda _, i: _sum(F.slice(d.blocks, F.lit(1), i)))
                     .alias("before")),
            lambda e: F.transform(e.n, lambda _, i: e.before[F.floor(i / _BLOCK).cast("int")]
                                  + _sum(F.slice(e.n, i - i % _BLOCK + 1, i % _BLOCK + 1)))))

    return F.when(F.size(numbers) == 0, F.array().cast("array<int>")).otherwise(
        let(F.struct(numbers.alias("n")), within))


def spans(text: Column, kind: str, rank: int, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches of ``pattern``, as an array of ``SPAN``.

    ``start`` and ``end`` count characters from 0, end exclusive; ``value`` is
    the match or one of its groups, ``before`` and ``after`` the characters around
    it (as far as the next match).  The text between matches and the matches add
    up to the text, which gives their places.  Null for texts without a match.
    """
    found = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"))

    def placed(f: Column) -> Column:
        parts = F.arrays_zip(F.slice(f.gaps, F.lit(1), F.size(f.matches)).alias("gap"), f.matches.alias("match"),
                             F.slice(f.gaps, F.lit(2), F.size(f.matches)).alias("next"),
                             f["values"].alias("value"))
        ends = running_total(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["match"])))
        return F.transform(
            F.arrays_zip(parts.alias("part"), ends.alias("end")),
            lambda z: F.struct((z.end - F.length(z.part["match"])).alias("start"), F.lit(rank).alias("rank"),
                               z.end.alias("end"), F.lit(kind).alias("kind"), z.part["value"].alias("value"),
                               F.right(z.part["gap"], F.lit(CONTEXT)).alias("before"),
                               F.left(z.part["next"], F.lit(CONTEXT)).alias("after")))

    return F.when(text.rlike(pattern), let(found, placed))


def joined(found: Column) -> Column:
    """``kind:start:end`` of every span, by start and rank, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count(found: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(found, lambda s: s.kind == kind)).cast("long")


def gathered(*found: Column) -> Column:
    """One array of the given arrays of spans, null ones counting as empty."""
    return F.concat(*[F.coalesce(f, F.array().cast(f"array<{SPAN}>")) for f in found])


def masked(text: Column, ranges: Column, mask: str) -> Column:
    """``text`` with each of the ``ranges`` (``start``, ``end``) replaced by ``mask``, overlapping ones as one."""
    def cut(c: Column) -> Column:
        state = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("kept"))
        # Text between ranges is kept; a range that begins inside an earlier one adds none.
        return F.aggregate(F.array_sort(c.ranges), state, lambda done, r: F.struct(
            F.greatest(done["end"], r["end"]).alias("end"),
            F.when((r["start"] < done["end"]), done["kept"]).otherwise(
                F.array_append(done["kept"], F.substring(c.text, done["end"] + 1, r["start"] - done["end"]))).alias("kept")),
            lambda done: F.array_join(F.array_append(done["kept"], F.substring(
                c.text, done["end"] + 1, F.length(c.text))), mask))

    return let(F.struct(text.alias("text"), ranges.alias("ranges")),
               lambda c: F.when(F.size(c.ranges) == 0, c.text).otherwise(cut(c)))
