"""Spans of regular-expression matches in whole texts, with built-in SQL functions only.

Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH = "array<struct<start: bigint, end: bigint, value: string, before: string>>"
_PART = 256  # entries that running() combines one by one


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, also where ``then`` uses it inside another lambda."""
    return F.get(F.transform(F.array(value), then), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """All of ``values`` (an array of longs, not empty) up to each one combined: running sums or running maxima.

    ``combine`` must be associative, with zero as its neutral value.  Entries are combined within parts first and
    then across them, since an array that grows by one entry is copied each time.
    """
    last = lambda x: F.coalesce(F.get(x, F.size(x) - 1), F.lit(0).cast("bigint"))

    def along(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<bigint>"),
                           lambda done, x: F.concat(done, F.array(combine(last(done), x))))

    def join(parts: Column) -> Column:
        before = F.concat(F.array(F.lit(0).cast("bigint")), along(F.transform(parts, last)))
        return F.flatten(F.zip_with(parts, F.slice(before, 1, F.size(parts)),
                                    lambda part, x: F.transform(part, lambda y: combine(x, y))))

    cut = lambda held: F.transform(F.sequence(F.lit(1), F.size(held), F.lit(_PART)), lambda i: along(F.slice(held, i, _PART)))
    return let(values, lambda held: let(cut(held), join))


def matches(text: Column, pattern: str | Column, size: Callable[[Column], Column] = F.length,
            context: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost non-overlapping matches: start, end, value and before.

    The text between matches gives the positions: a match starts where everything before it ends.  ``size`` measures
    text, by default in characters.  ``before`` is what ``context`` makes of the text in front of a match, back to
    the end of the third match before it; without ``context`` it is empty.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.filter(F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
                                  F.split(text, pattern, -1).alias("gap")), lambda x: x["value"].isNotNull())

    def measure(held: Column) -> Column:
        def before(x: Column, i: Column) -> Column:
            if context is None:
                return F.lit("")
            earlier = [F.get(held, i - k)[part] for k in (2, 1) for part in ("gap", "value")]
            return context(F.concat(*(F.coalesce(part, F.lit("")) for part in earlier), x["gap"]))
        return F.transform(held, lambda x, i: F.struct(
            size(x["value"]).cast("bigint").alias("size"), size(x["gap"]).cast("bigint").alias("gap"),
            x["value"].alias("value"), before(x, i).alias("before")))

    def place(held: Column) -> Column:
        ends = running(F.transform(held, lambda x: x["gap"] + x["size"]), lambda a, b: a + b)
        return F.zip_with(held, ends, lambda x, end: F.struct(
            (end - x["size"]).alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before")))

    return F.when(F.rlike(text, pattern), let(let(found, measure), place)).otherwise(F.array().cast(MATCH))


def all_spans(kinds: dict[str, Column]) -> Column:
    """One array(start, kind, end, value, before) of several kinds' matches, by start and then in the order given."""
    def named(rank: int, kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind"),
            x["value"].alias("value"), x["before"].alias("before")))

    return F.array_sort(F.concat(*(named(i, kind, found) for i, (kind, found) in enumerate(kinds.items()))))


def digest_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint")


def outside(spans: Column, known: Column) -> Column:
    """Those of ``spans`` that overlap none of ``known``, by start."""
    far = 1 << 40  # beyond any position
    mark = lambda x, own: F.struct(x["start"].alias("start"), x["end"].alias("end"), own.alias("own"))
    merged = F.array_sort(F.concat(F.transform(spans, lambda x: mark(x, x)),
                                   F.transform(known, lambda x: mark(x, F.lit(None)))))

    def check(held: Column) -> Column:
        fence = lambda x, value: F.when(x["own"].isNull(), value).otherwise(F.lit(0).cast("bigint"))
        behind = running(F.transform(held, lambda x: fence(x, x["end"])), F.greatest)
        ahead = F.reverse(running(F.reverse(F.transform(held, lambda x: fence(x, far - x["start"]))), F.greatest))
        checked = F.zip_with(held, F.arrays_zip(behind.alias("behind"), ahead.alias("ahead")), lambda x, y: F.when(
            (y["behind"] <= x["start"]) & (far - y["ahead"] >= x["end"]), x["own"]))
        return F.filter(checked, lambda x: x.isNotNull())

    return F.when((F.size(known) == 0) | (F.size(spans) == 0), spans).otherwise(let(merged, check))


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with every stretch that spans cover (sorted by start) replaced by ``mask``."""
    def mark(held: Column) -> Column:
        ends = running(F.transform(held, lambda x: x["end"]), F.greatest)
        done = F.slice(F.concat(F.array(F.lit(0).cast("bigint")), ends), 1, F.size(held))
        return F.zip_with(held, done, lambda x, at: F.struct(
            at.alias("at"), x["start"].alias("start"), F.greatest(at, x["end"]).alias("end")))

    def part(marks: Column) -> Column:
        """The text from where the marks before these end to where these do; a piece of its own, since the search for a
        position starts at the beginning."""
        first, last = F.get(marks, F.lit(0))["at"], F.get(marks, F.size(marks) - 1)["end"]
        own = F.struct(marks.alias("marks"), first.alias("first"),
                       F.substring(text, (first + 1).cast("int"), (last - first).cast("int")).alias("text"))
        return let(own, lambda held: F.array_join(F.transform(held["marks"], lambda x: F.when(
            x["start"] >= x["at"], F.concat(F.substring(
                held["text"], (x["at"] - held["first"] + 1).cast("int"), (x["start"] - x["at"]).cast("int")), F.lit(mask)))
            .otherwise(F.lit(""))), ""))

    def replace(marks: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.size(marks), F.lit(_PART)), lambda i: part(F.slice(marks, i, _PART)))
        end = F.get(marks, F.size(marks) - 1)["end"]
        return F.concat(F.array_join(parts, ""), F.substring(text, (end + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, let(let(spans, mark), replace)).otherwise(text)
