"""Text spans as column expressions: where a pattern matches, and what to do with it.

Spans are arrays of structs with ``start`` and ``end`` in code points, from
zero, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,kind:int,end:int>>"
#: Length of the pieces in which running totals are taken.
PIECE = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """Running totals of an array of whole numbers, or running maxima and the like.

    Appending to an array copies it, so totals are taken within short pieces, then
    over the pieces' totals: the work stays in proportion to the array's length.
    """
    if not levels:
        add = lambda done, x: F.concat(done, F.array(F.coalesce(combine(F.try_element_at(done, F.lit(-1)), x), x)))
        return F.aggregate(values, F.array().cast("array<int>"), add)

    def join(own: Column, before: Column) -> Column:
        return F.flatten(F.transform(own, lambda piece, i: F.when(i == 0, piece).otherwise(
            let(F.get(before, i - 1), lambda so_far: F.transform(piece, lambda x: combine(so_far, x))))))

    def cut(whole: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / PIECE).cast("int"))
        own = F.transform(numbers, lambda i: running(F.slice(whole, i * PIECE + 1, F.lit(PIECE)), combine, 0))
        return let(own, lambda pieces: let(
            running(F.transform(pieces, lambda piece: F.element_at(piece, -1)), combine, levels - 1),
            lambda before: join(pieces, before)))

    return let(values, lambda whole: F.when(F.size(whole) > PIECE, cut(whole)).otherwise(running(whole, combine, 0)))


def locate(text: Column, pattern: str, groups: dict[str, int] | None = None) -> Column:
    """``start, end, match`` of a pattern's leftmost non-overlapping matches.

    ``groups`` adds capture groups under the given names.  The text is cut at
    the matches, and the lengths of the cuts and matches add up to positions.
    Texts without a match cost one search.
    """
    groups = groups or {}
    names = ["match", *groups]
    kind = "array<struct<start:int,end:int," + ",".join(f"{name}:string" for name in names) + ">>"
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        *(F.regexp_extract_all(text, F.lit(pattern), F.lit(number)).alias(name) for name, number in groups.items()),
    )
    matched = F.filter(parts, lambda part: part.match.isNotNull())  # the last cut has no match after it

    def place(found: Column) -> Column:
        ends = running(F.transform(found, lambda part: F.length(part.gap) + F.length(part.match)), lambda a, b: a + b)
        return let(ends, lambda upto: F.transform(found, lambda part, i: F.struct(
            (F.get(upto, i) - F.length(part.match)).alias("start"), F.get(upto, i).alias("end"),
            *(part[name].alias(name) for name in names))))

    return F.when(text.rlike(pattern), let(matched, place)).otherwise(F.array()).cast(kind)


def apart(spans: Column, others: Column) -> Column:
    """The spans, in order, that overlap none of the others."""
    entry = lambda s, number: F.struct(s.start.alias("start"), number.alias("number"), s.end.alias("end"))

    def select(own: Column) -> Column:
        mixed = F.array_sort(F.concat(
            F.transform(others, lambda s: entry(s, F.lit(-1))), F.transform(own, lambda s, i: entry(s, i))))

        def free(entries: Column) -> Column:
            ended = running(F.transform(entries, lambda s: F.when(s.number < 0, s.end).otherwise(0)), F.greatest)
            begins = F.transform(F.reverse(entries), lambda s: F.when(s.number < 0, s.start).otherwise((1 << 31) - 1))
            return let(ended, lambda before: let(F.reverse(running(begins, F.least)), lambda after: F.transform(
                F.filter(entries, lambda s, i: (s.number >= 0) & (F.get(before, i) <= s.start) & (F.get(after, i) >= s.end)),
                lambda s: F.get(own, s.number))))

        return let(mixed, free)

    return let(spans, lambda own: F.when((F.size(own) > 0) & (F.size(others) > 0), select(own)).otherwise(own))


def of_kind(spans: Column, kind: int) -> Column:
    """Spans reduced to ``start, kind, end``, which sort by start and then kind."""
    return F.transform(
        spans, lambda s: F.struct(s.start.alias("start"), F.lit(kind).alias("kind"), s.end.alias("end"))
    ).cast(SPAN)


def count_kind(spans: Column | str, kind: int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def describe(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ","
    )


def with_pieces(text: Column, use: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """``use(piece)``, where ``piece(start, end)`` cuts the text between two positions.

    Pieces come from an encoding of equal width per character, so finding a
    position takes no search, however far into the text it lies.
    """
    order = F.unhex(F.lit("0000FEFF"))  # without it, a piece could lose a leading byte-order mark
    return let(F.encode(text, "UTF-32"), lambda wide: use(lambda start, end: F.decode(
        F.concat(order, F.substring(wide, 4 * start + 1, 4 * (end - start))), "UTF-32")))


def redact(text: Column, spans: Column, mark: str) -> Column:
    """The text with every stretch covered by sorted spans replaced by ``mark``."""

    def rebuild(piece: Callable[[Column, Column], Column], covered: Column) -> Column:
        before = lambda i: F.when(i == 0, 0).otherwise(F.get(covered, i - 1))
        kept = F.transform(spans, lambda s, i: F.when(
            s.start >= before(i), F.concat(piece(before(i), s.start), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(kept, ""), piece(F.element_at(covered, -1), F.length(text)))

    covered = running(F.transform(spans, lambda s: s.end), F.greatest)
    whole = with_pieces(text, lambda piece: let(covered, lambda upto: rebuild(piece, upto)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
