"""Selecting parts of stored HTML pages with native column expressions.

Pages are matched with Java regular expressions evaluated inside the JVM
(``regexp_extract_all`` and higher-order array functions), so extraction
runs in whole-stage code generation with no Python worker.  The patterns
rely on the crawled pages' markup: elements that hold the wanted values
do not nest inside an element of the same tag, except that a label
``span`` may hold one inner ``span``.
"""

from __future__ import annotations

import re
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = 0xA0
# The ampersand comes last, so that what it stands before isn't decoded twice.
MARKUP_CHARACTERS = {"<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;", "&": "&amp;"}
NAMED_CHARACTERS = " ".join(f"{name};={code}" for name, code in (name2codepoint | {"apos": ord("'")}).items())

BOM = "﻿"


def strip_bom(body: Column) -> Column:
    """Body without a leading byte-order mark."""
    return F.when(body.startswith(BOM), F.substr(body, F.lit(2))).otherwise(body)


def _class_attr(css_class: str, exact: bool) -> str:
    """Regex for an opening tag's class attribute (holding or equal to a class)."""
    c = re.escape(css_class)
    if exact:
        return rf"""\bclass\s*=\s*["']{c}["']"""
    return rf"""\bclass\s*=\s*["](?:[^"]*\s)?{c}(?:\s[^"]*)?["]"""


def open_tag(tag: str, css_class: str | None = None, exact: bool = False,
             attr: str | None = None) -> str:
    """Regex for an opening tag with an optional class or attribute test."""
    inner = r"[^>]*"
    if css_class is not None:
        inner = rf"[^>]*?{_class_attr(css_class, exact)}[^>]*"
    elif attr is not None:
        inner = rf"[^>]*?\b{attr}[^>]*"
    return rf"<{tag}\b{inner}>"


def element_pattern(tag: str, css_class: str | None = None, exact: bool = False,
                    attr: str | None = None, nested_once: bool = False) -> str:
    """Regex capturing the inner HTML of matching elements (group 1).

    With ``nested_once`` one inner element of the same tag is allowed.
    """
    body = r"(.*?)"
    if nested_once:
        body = rf"((?:(?!</?{tag}\b).|<{tag}\b[^>]*>(?:(?!</?{tag}\b).)*</{tag}>)*?)"
    return rf"(?si){open_tag(tag, css_class, exact, attr)}{body}</{tag}\s*>"


def inner_all(html: Column, tag: str, css_class: str | None = None, exact: bool = False,
              attr: str | None = None, nested_once: bool = False) -> Column:
    """Inner HTML of every matching element, in page order."""
    pattern = element_pattern(tag, css_class, exact, attr, nested_once)
    return F.regexp_extract_all(html, F.lit(pattern), 1)


def inner_first(html: Column, tag: str, css_class: str | None = None, exact: bool = False,
                attr: str | None = None, nested_once: bool = False) -> Column:
    """Inner HTML of the first matching element, or null.

    The match takes in all that follows, so nothing behind the element is searched.
    """
    pattern = element_pattern(tag, css_class, exact, attr, nested_once) + ".*"
    return F.get(F.regexp_extract_all(html, F.lit(pattern), 1), 0)


def has_element(html: Column, tag: str, css_class: str | None = None) -> Column:
    return html.rlike(rf"(?si){open_tag(tag, css_class)}")


def attr_value(tag_html: Column, tag: str, attr: str) -> Column:
    """Value of ``attr`` on the first ``tag`` in a fragment, or null."""
    pattern = rf"""(?si)<{tag}\b[^>]*?\b{attr}\s*=\s*["']([^"']*)["']"""
    return unescape(F.get(F.regexp_extract_all(tag_html, F.lit(pattern), 1), 0))


def attr_values(html: Column, tag: str, attr: str) -> Column:
    """Values of ``attr`` on every ``tag`` in a fragment, in order."""
    pattern = rf"""(?si)<{tag}\b[^>]*?\b{attr}\s*=\s*["']([^"']*)["']"""
    return F.transform(F.regexp_extract_all(html, F.lit(pattern), 1), unescape)


def itemprop_inner(html: Column, tag: str, prop: str) -> Column:
    """Inner HTML of the first ``tag`` whose ``itemprop`` is ``prop``, or null."""
    pattern = rf"""(?si)<{tag}\b[^>]*\bitemprop\s*=\s*["']{prop}["'][^>]*>(.*?)</{tag}\s*>"""
    return F.get(F.regexp_extract_all(html, F.lit(pattern), 1), 0)


def meta_content(html: Column, prop: str) -> Column:
    """``content`` of the first ``meta`` whose ``property`` is ``prop`` (either
    attribute order), or null."""
    value = r"""["']([^"']*)["']"""
    named = rf"""\bproperty\s*=\s*["']{re.escape(prop)}["']"""
    first = rf"(?si)<meta\b[^>]*{named}[^>]*\bcontent\s*=\s*{value}"
    second = rf"(?si)<meta\b[^>]*\bcontent\s*=\s*{value}[^>]*{named}"
    return unescape(F.coalesce(F.get(F.regexp_extract_all(html, F.lit(first), 1), 0),
                               F.get(F.regexp_extract_all(html, F.lit(second), 1), 0)))


# Text between references, a reference, or a lone ampersand.
_REFERENCES = r"([^&]+|&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[A-Za-z][A-Za-z0-9]*;|&)"


def _referred(part: Column) -> Column:
    """What stands for a reference: its character, or a name if markup uses that character."""
    code = F.when(part.rlike("^&#[xX]"), F.conv(F.regexp_extract(part, "([0-9a-fA-F]+);", 1), 16, 10)) \
            .when(part.startswith("&#"), F.regexp_extract(part, "([0-9]+);", 1)) \
            .otherwise(F.try_element_at(F.str_to_map(F.lit(NAMED_CHARACTERS), F.lit(" "), F.lit("=")),
                                        F.substring(part, 2, 12))).cast("int")
    kept = part
    for char, name in MARKUP_CHARACTERS.items():
        kept = F.when(code == ord(char), name).otherwise(kept)
    plain = (code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)) & ~code.isin(*map(ord, MARKUP_CHARACTERS))
    return (F.when(code == NO_BREAK_SPACE, " ")
             .when(plain, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(kept))


def decode_page(body: Column) -> Column:
    """A page with its character references decoded, named (HTML 4) and numeric.

    Characters that markup uses stay references, in the form that ``unescape``
    reads, so the page can still be taken apart.  No-break spaces become plain
    ones, as they only lay out the crawled pages.
    """
    return F.array_join(F.transform(
        F.regexp_extract_all(body, F.lit(_REFERENCES), 1),
        lambda part: F.when(part.startswith("&") & part.endswith(";"), _referred(part)).otherwise(part)), "")


def unescape(text: Column) -> Column:
    """Decode the references that ``decode_page`` leaves."""
    out = text
    for char, name in MARKUP_CHARACTERS.items():
        out = F.replace(out, F.lit(name), F.lit(char))
    return out


def text_of(html: Column) -> Column:
    """Text content of a fragment: tags removed, references decoded."""
    return unescape(F.regexp_replace(html, r"(?s)<[^>]*>", ""))
