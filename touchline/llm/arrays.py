"""Native steps over long arrays inside a row, in time that follows their length.

Spark has no running total over an array, and appending to an array copies it.
So totals are kept for stretches of ``STRETCH`` elements and then put together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRETCH = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, also where ``body`` uses it for each element of an array."""
    return F.get(F.transform(F.array(value), body), 0)


def running(values: Column, start: int, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an integer array, ``combine`` over it and all before it, from ``start`` on."""
    first = F.array(F.lit(start))

    def extend(done: Column, value: Column) -> Column:
        return F.array_append(done, combine(F.element_at(done, -1), value))

    def joined(parts: Column) -> Column:
        before = F.aggregate(parts, first, lambda done, part: extend(done, F.element_at(part, -1)))
        return let(before, lambda b: F.flatten(F.transform(parts, lambda part, i: F.transform(
            F.slice(part, 2, STRETCH), lambda x: combine(F.get(b, i), x)))))

    def stretches(v: Column) -> Column:
        last = F.floor((F.size(v) - 1) / STRETCH).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.aggregate(
            F.slice(v, i * STRETCH + 1, STRETCH), first, extend))

    return let(values, lambda v: let(stretches(v), joined))


def running_sum(values: Column) -> Column:
    return running(values, 0, lambda a, b: a + b)


def running_max(values: Column, start: int) -> Column:
    return running(values, start, F.greatest)


def text_between(pieces: Column, begin: Column, end: Column, width: int) -> Column:
    """Characters from ``begin`` up to ``end`` of a text cut into ``pieces`` of ``width`` characters."""
    first, last = (F.floor(x / width).cast("int") for x in (begin, end))
    offset = (begin % width).cast("int")
    opening = F.substring(F.get(pieces, first), offset + 1, F.when(first == last, end - begin).otherwise(F.lit(width)))
    rest = F.concat(F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
                    F.coalesce(F.substring(F.get(pieces, last), F.lit(1), (end % width).cast("int")), F.lit("")))
    return F.concat(F.coalesce(opening, F.lit("")), F.when(last > first, rest).otherwise(""))
