"""Text normalisers as Column expressions (no Python UDFs).

There are several deliberately different normalisers, and they must not be merged:

* ``anchor_key``: upper-case key for anchor task names (spaces trimmed, only
  Spanish accented capitals unaccented).
* ``fold``: the rule-matching fold (missing markers to '', en dash to '-',
  combining marks removed, whitespace collapsed, lower-cased).
* ``unit_key``: ``fold`` reduced to runs of ``a-z0-9`` separated by one space.
* ``simple_fold``: combining marks removed and lower-cased, nothing else.
* ``title_case``: Spanish title case that keeps separators and small words.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseclock.config import SMALL_WORDS

EN_DASH = "–"
EM_DASH = "—"
NBSP = " "

# Java regex flag: make \s, \w and friends Unicode-aware (no-break space included).
_U = "(?U)"


@lru_cache(maxsize=1)
def _decomposition_table() -> tuple[str, str]:
    """Precomposed letters and the base letter their canonical decomposition keeps.

    Derived from unicodedata: every code point of the alphabetic BMP blocks whose
    NFD form, with combining marks (category Mn) removed, is one other character.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x3000):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_marks(c: Column) -> Column:
    """Remove combining marks, as NFD followed by dropping category Mn."""
    src, dst = _decomposition_table()
    return F.regexp_replace(F.translate(c, src, dst), r"\p{Mn}", "")


def strip_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode whitespace (no-break space included)."""
    return F.regexp_replace(c, _U + r"^\s+|\s+$", "")


def clean_text(c: Column) -> Column:
    """Stripped text; NULL when NULL or blank."""
    s = strip_ws(c)
    return F.when(s != "", s)


def strict_text(c: Column) -> Column:
    """No-break space to space, stripped; '' for NULL, blank and nan/none/nat markers."""
    s = strip_ws(F.regexp_replace(c, NBSP, " "))
    missing = c.isNull() | (s == "") | F.lower(s).isin("nan", "none", "nat")
    return F.when(missing, F.lit("")).otherwise(s)


def fold(c: Column) -> Column:
    """Rule-matching fold of task names, units and signer names."""
    s = strict_text(c)
    s = strip_marks(F.translate(s, EN_DASH, "-"))
    s = F.regexp_replace(s, _U + r"\s+", " ")
    return F.lower(strip_ws(s))


def unit_key(c: Column) -> Column:
    """``fold`` with '-' and every other run outside a-z0-9 turned into one space."""
    return key_of_fold(fold(c))


def key_of_fold(folded: Column) -> Column:
    """unit_key from an already folded text."""
    return F.trim(F.regexp_replace(folded, "[^a-z0-9]+", " "))


def tidy_unit(c: Column) -> Column:
    """Unit text as written, stripped, en dash to '-', whitespace runs to one space."""
    s = F.translate(strict_text(c), EN_DASH, "-")
    return strip_ws(F.regexp_replace(s, _U + r"\s+", " "))


def simple_fold(c: Column) -> Column:
    """Combining marks removed and lower-cased."""
    return F.lower(strip_marks(c))


def anchor_key(c: Column) -> Column:
    """NULL as '', spaces trimmed, upper-cased, ÁÉÍÓÚÜÑ to AEIOUUN; inner spaces kept."""
    return F.translate(F.upper(F.trim(F.coalesce(c, F.lit("")))), "ÁÉÍÓÚÜÑ", "AEIOUUN")


# Markers: _SEP follows every separator so initcap starts a word there; _KEEP shields
# a small word from initcap. Both are control characters removed at the end.
_SEP = "\u0002"
_KEEP = "\u0001"


def title_case(c: Column, small_words: tuple[str, ...] = SMALL_WORDS) -> Column:
    """Spanish title case.

    The stripped text is split at whitespace, '/' and '-', keeping separators.
    Each word is lower-cased with its first character upper-cased, except the
    small words, which stay lower-case unless they are the first word.
    NULL or blank gives NULL.

    Built from initcap, which lower-cases and starts words only after a plain
    space: small words that follow an earlier word are shielded by a marker,
    a marker and a space are put after every other separator, initcap runs,
    and the markers are removed. Every step is a compiled JVM expression.
    """
    s = clean_text(c)
    words = "|".join(small_words)
    low = F.lower(s)
    shielded = F.regexp_replace(low, _U + r"(?<=[^\s/-])([\s/-]+)(" + words + r")(?=[\s/-]|$)",
                                "$1" + _KEEP + "$2")
    marked = F.regexp_replace(shielded, _U + r"([/\-]|[^\S ])", "$1" + _SEP + " ")
    titled = F.translate(F.replace(F.initcap(marked), F.lit(_SEP + " "), F.lit("")), _KEEP, "")
    return F.when(s.isNotNull(), titled)


def safe_round(c: Column, digits: int) -> Column:
    """Round half-up; NULL, NaN and infinity give NULL."""
    d = c.cast("double")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != float("inf"))
    return F.when(finite, F.round(c, digits))
