"""Parsing of landed text fields into typed readings.

Both parsers are plain column expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO calendar date, optionally followed by ' ' or 'T' and HH:mm or HH:mm:ss, between blanks.
ISO_DATE_PATTERN = r"^\s*+[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\s*+$"
# An optional sign, ASCII digits with an optional decimal part, an optional exponent, between blanks.
READING_PATTERN = r"^\s*+[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\s*+$"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _is_digit(c: Column) -> Column:
    """Whether ``c`` begins with an ASCII digit."""
    return (c >= "0") & (c < ":")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time of day into ``timestamp_ntz``.

    Impossible dates (2023-02-30, month 13), other layouts such as
    ``MM/dd/yyyy`` and null all give null; a time of day is kept.
    """
    # Most texts are a bare date. What the cast accepts with hyphens at these places and a last digit has that
    # layout, and a few looks at the text cost less than the pattern.
    bare = (F.octet_length(text) == 10) & (F.instr(text, "-") == 5) & (F.locate("-", text, 6) == 8)
    bare = bare & _is_digit(F.substring(text, 10, 1))
    # The cast reads all these layouts itself and passes over blanks around them.
    return F.when(bare | text.rlike(ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_reading(text: Column) -> Column:
    """Parse a reading into a finite double, or null.

    Only plain decimal numbers with an optional exponent are accepted; 'NaN',
    'inf', thousands separators, non-ASCII digits and empty text give null.
    """
    v = text.try_cast("double")
    # Most texts are short numbers without an exponent: what the cast accepts between two digits without these
    # letters has that form, and so few digits always fit a double. A few looks cost less than the pattern.
    short = (F.octet_length(text) <= 300) & _is_digit(text) & _is_digit(F.substring(text, -1, 1))
    for letter in "eExX":
        short = short & ~text.contains(letter)
    # Other numbers of the pattern are never NaN either, but may be too large for a double.
    return F.when(short, v).when(text.rlike(READING_PATTERN) & (F.abs(v) != F.lit(float("inf"))), v)


def utc_date(ts_ltz: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_ltz) / F.lit(86_400_000_000)).cast("int"))
