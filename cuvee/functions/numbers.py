"""Reading lab text as numbers, grades and labels, all as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuvee.schema import GOOD_GRADE

# Characters trimmed from both ends of lab text: ASCII white space and the no-break space.
TRIM_CHARS = " \t\n\r\f\u000b\u00a0"

# Plain decimal notation: optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with white space (including U+00A0) removed from both ends."""
    return F.trim(_col(c), F.lit(TRIM_CHARS))


def measurement_number(c: Column | str) -> Column:
    """A measurement's number: trimmed text read as a plain decimal, else null.

    Empty text, ``NA``, comma decimals (``3,2``) and any other text give null, never an error.
    """
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def unreadable_text(c: Column | str) -> Column:
    """True for non-null text that holds no number."""
    return _col(c).isNotNull() & measurement_number(c).isNull()


def quality_value(c: Column | str = "quality") -> Column:
    """Taster's grade: trimmed text read as an integer; null for null or non-integer text."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def good_label(grade: Column | str, threshold: int = GOOD_GRADE) -> Column:
    """Boolean label ``grade >= threshold``; the bound is inclusive and null stays null."""
    return _col(grade) >= F.lit(threshold)


def strict_threshold_label(c: Column | str, threshold: int = GOOD_GRADE) -> Column:
    """Strict labelling: cast the text to int and compare; non-integer text raises under ANSI."""
    return _col(c).cast("int") >= F.lit(threshold)


def number_from_text(c: Column | str) -> Column:
    """Lenient number reading used for tracked parameters: ``'200.0'`` is 200, ``'None'`` is null."""
    d = trimmed(c).try_cast("double")
    return F.when(~F.isnan(d), d)


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)
