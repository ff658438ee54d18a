"""Column expressions that turn statement field text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schema import AMOUNT

# A signed decimal number with an optional exponent: "12", "-0.68", "5.",
# ".5", "+3", "-1.216e+01".  Anything else (commas, parentheses, "N/A") is
# not an amount.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The text a Spark 3.5 job compared with an integer literal: a sign, digits
# and an optional fraction, no exponent.
LEGACY_AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Statement dates: month/day/four-digit year, month and day one or two digits.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Spark's trim() removes spaces only; statement blanks include tabs and
# line breaks as well.
_EDGE_BLANKS = r"^\s+|\s+$"


def strip_blanks(c: Column) -> Column:
    """Remove white space of any kind from both ends of a string."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def parse_amount(text: Column) -> Column:
    """Amount text -> decimal(18,2), rounded half-up to cents.

    Surrounding blanks are ignored.  Text that is not a plain signed number
    with an optional exponent, or that needs more than 16 integer digits,
    gives NULL instead of an error.
    """
    t = strip_blanks(text)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(AMOUNT))


def parse_legacy_amount(text: Column) -> Column:
    """Amount text -> int, truncated toward zero, as a Spark 3.5 job compared it.

    Only plain decimals qualify (no exponent); values outside the 32-bit
    range give NULL.  This reproduces the old report that dropped credits
    below one dollar, without switching ANSI mode off.
    """
    t = strip_blanks(text)
    whole = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(LEGACY_AMOUNT_PATTERN), whole.try_cast("int"))


def parse_statement_date(text: Column) -> Column:
    """M/d/yyyy text -> date; impossible or other-format dates give NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def blank_to_null(text: Column) -> Column:
    """Statement fields use "" for missing; the typed table uses NULL."""
    return F.nullif(text, F.lit(""))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def month_start(d: Column) -> Column:
    """First day of a date's calendar month."""
    return F.trunc(d, "month")
