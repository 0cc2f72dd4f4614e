"""String expressions shared by the cleaners and the reports.

All of them are native Spark ``Column`` expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped as white space: Unicode White_Space (tab, line
# feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, en quad .. hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space) plus the four ASCII separators U+001C..U+001F, which the feed's
# producers also treat as white space. ``trim`` alone only removes spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column) -> Column:
    """Remove Unicode white space at both ends; inner white space is kept.
    Linear in the stripped ends only, however long the text."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def blank_to_null(col: Column) -> Column:
    """Strip, and turn text that is empty afterwards into null."""
    return F.nullif(strip(col), F.lit(""))


# Accented letters and their base letters, position by position: every letter that
# Unicode composes of one letter and combining marks.
_DECOMPOSED = {letter: unicodedata.normalize("NFD", letter) for letter in map(chr, range(0xC0, 0xAC00))}
_ACCENTED = "".join(letter for letter, parts in _DECOMPOSED.items()
                    if unicodedata.category(letter)[0] == "L" and len(parts) > 1 and all(unicodedata.category(mark) == "Mn" for mark in parts[1:]))
_UNACCENTED = "".join(_DECOMPOSED[letter][0] for letter in _ACCENTED)


def remove_accents(col: Column) -> Column:
    """Letters without their accents, whether written as one character or as a letter
    with combining marks."""
    return F.regexp_replace(F.translate(col, _ACCENTED, _UNACCENTED), r"\p{Mn}+", "")


def fold_name(col: Column) -> Column:
    """Fold a free-text name for matching: accents removed (as single letters or
    as combining marks), lower case,
    hyphens as spaces, white space runs collapsed to one space, trimmed."""
    lowered = F.lower(remove_accents(col))
    spaced = F.regexp_replace(lowered, "-", " ")
    collapsed = F.regexp_replace(spaced, r"(?U)\s+", " ")
    return strip(collapsed)
