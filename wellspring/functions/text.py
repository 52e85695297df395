"""Text cleaning expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as edge white space: ASCII white space, the Unicode
# separators (Zs, Zl, Zp), the information separators U+001C..U+001F and NEL.
# This is the same set as Python's str.isspace().
WHITE_SPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and Unicode spaces.

    Spark's ``trim`` only removes the space character unless the others are named.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


# A private-use character that report text never holds; it marks the spaces
# inserted after each non-letter so they can be removed after ``initcap``.
_RUN_MARK = "\ue000"


def title_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Any non-letter (digit, punctuation, space, combining mark) ends a run, so
    ``Shell/SPDC`` becomes ``Shell/Spdc`` and ``2nd`` becomes ``2Nd``. ``initcap``
    only restarts after spaces, which is enough for most names. Where a letter follows
    another non-letter, a marked space is inserted after every run of non-letters,
    ``initcap`` runs, and the marked spaces are removed again. All steps are
    code-generated string functions.
    """
    text = _col(c)
    marked = F.regexp_replace(text, r"(\P{L}+)", "$1" + _RUN_MARK + " ")
    restarted = F.replace(F.initcap(marked), F.lit(_RUN_MARK + " "), F.lit(""))
    return F.when(text.rlike(r"[^\p{L} ]\p{L}"), restarted).otherwise(F.initcap(text))


def clean_name(c: Column | str) -> Column:
    """Strip edge white space, then title-case letter runs. NULL stays NULL."""
    return title_runs(strip_edges(c))


def clean_reason_staged(c: Column | str) -> Column:
    """Shut-in reason as the clean file holds it: stripped, '' when missing."""
    return strip_edges(F.coalesce(_col(c), F.lit("")))


def clean_reason_stored(c: Column | str) -> Column:
    """Shut-in reason as the stored table holds it: stripped, NULL when empty."""
    staged = clean_reason_staged(c)
    return F.when(staged != "", staged)


def composed(c: Column | str) -> Column:
    """The text in composed Unicode form (NFC), so that a letter and its accent are one character however they were typed.

    ASCII text is composed already. NULL stays NULL.
    """
    text = _col(c)
    compose = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))  # comes with Spark
    return F.when(text.rlike(r"[^\x00-\x7F]"), compose).otherwise(text)
