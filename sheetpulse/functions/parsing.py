"""Column expressions that turn sheet cell texts into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and can also be used inside higher-order-function lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetpulse.schemas import NUM

# Unicode-aware "nothing but white space" test (tab and no-break space included).
_BLANK = r"(?U)^\s*$"
# Leading or trailing ASCII white space.
_ASCII_EDGES = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$"
# A plain decimal number in ASCII digits: sign, digits, fraction, exponent.
_DAILY_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"
# Summary measures: optional sign and fraction, no exponent.
_SUMMARY_NUMBER = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Header label formats, tried in this order; each is first checked for shape
# so that only the whole text can match.
DATE_FORMATS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$", "M/d/yy"),
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
]


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | c.rlike(_BLANK)


def fill_blank(c: Column) -> Column:
    """The text ``0`` for a null, empty or white-space-only cell, else the cell."""
    return F.when(is_blank(c), F.lit("0")).otherwise(c)


def _daily_number(cell: Column) -> Column:
    trimmed = F.regexp_replace(F.translate(cell, "+,", ""), _ASCII_EDGES, "")
    return F.when(trimmed.rlike(_DAILY_NUMBER), trimmed.try_cast(NUM))


def _summary_number(cell: Column) -> Column:
    trimmed = F.regexp_replace(F.translate(cell, ",", ""), _ASCII_EDGES, "")
    return F.when(~is_blank(cell) & trimmed.rlike(_SUMMARY_NUMBER), trimmed.try_cast(NUM))


def parse_daily_count(cell: Column) -> Column:
    """Daily cell text to a count: strip every ``+`` and ``,``, junk becomes 0.

    Negatives, fractions and exponents survive; values round to six decimals,
    half away from zero; text outside ``decimal(38,6)`` becomes 0.
    """
    return F.coalesce(_daily_number(cell), F.lit(0).cast(NUM))


def parse_summary_count(cell: Column) -> Column:
    """Summary measure text to a number: strip only ``,``, junk becomes 0."""
    return F.coalesce(_summary_number(cell), F.lit(0).cast(NUM))


def is_unread_daily(cell: Column) -> Column:
    """Whether a daily cell holds text that ``parse_daily_count`` can't read."""
    return ~is_blank(cell) & _daily_number(cell).isNull()


def is_unread_summary(cell: Column) -> Column:
    """Whether a summary cell holds text that ``parse_summary_count`` can't read."""
    return ~is_blank(cell) & _summary_number(cell).isNull()


def parse_label_date(label: Column) -> Column:
    """Header label to a date, trying the known formats in order; else null."""
    return F.coalesce(
        *[F.when(label.rlike(shape), F.try_to_date(label, fmt)) for shape, fmt in DATE_FORMATS]
    )
