"""Text tidying expressions (native, no Python per row)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex pieces.  (?U) makes \s match every Unicode white-space
# character; \p{Z} adds the remaining space separators and \x1c-\x1f the
# information separators that text tools also treat as white space.
_SPACE = r"[\s\p{Z}\x{1c}-\x{1f}]"
_EDGES = rf"(?U)^{_SPACE}+|{_SPACE}+$"
_LINE_BREAK = r"\r\n|\n|\r"


def tidy_text(c: Column) -> Column:
    """Each line break becomes one space, then white space is cut at both
    ends.  Inner spaces stay; an all-blank value becomes ``''``."""
    return F.regexp_replace(F.regexp_replace(c, _LINE_BREAK, " "), _EDGES, "")


def trim_edges(c: Column) -> Column:
    """White space (any Unicode space or line break) cut at both ends only."""
    return F.regexp_replace(c, _EDGES, "")


def squeeze_text(c: Column) -> Column:
    """Trim at both ends and collapse every inner run of white space."""
    return F.regexp_replace(
        F.regexp_replace(c, rf"(?U){_SPACE}+", " "), _EDGES, "")


def null_if_blank(c: Column, tokens: tuple[str, ...] = ("-", "N/A", "")) -> Column:
    """Null for placeholder texts such as ``-``, ``N/A`` or the empty text."""
    return F.when(~c.isin(*tokens), c)


def distinct_names(names: Sequence[str]) -> list[str]:
    """The names, numbered where one equals an earlier one but for case: ``foot (2)``."""
    taken: set[str] = set()
    out = []
    for name in names:
        free, n = name, 1
        while free.lower() in taken:
            n += 1
            free = f"{name} ({n})"
        taken.add(free.lower())
        out.append(free)
    return out
