"""Column expressions that turn the text fields of incident exports into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM. Malformed input becomes NULL rather
than an error, because exports are dirty and ANSI casts would fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time of day as H:mm or HH:mm, hour 0-23 and minute 0-59 ('7:05', '07:05').
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
# Date as month/day/4-digit year with 1- or 2-digit month and day.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# A whole number, as incident ids are written.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number with an optional exponent; words such as 'nan' fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# The seven weekday names as exports write them.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(time_text: Column | str) -> Column:
    """Hour 0-23 of an H:mm or HH:mm time, else NULL ('24:00' and 'noon' are NULL)."""
    t = _col(time_text)
    return F.when(t.rlike(TIME_PATTERN),
                  F.split_part(t, F.lit(":"), F.lit(1)).cast("int"))


def date_of(date_text: Column | str) -> Column:
    """Calendar date of a month/day/year text, NULL when malformed or impossible."""
    d = _col(date_text)
    return F.when(d.rlike(DATE_PATTERN), F.try_to_date(d, "M/d/yyyy"))


def minutes_of(time_text: Column | str) -> Column:
    """Minutes after midnight of a valid H:mm time, else NULL."""
    t = _col(time_text)
    return F.when(t.rlike(TIME_PATTERN),
                  F.split_part(t, F.lit(":"), F.lit(1)).cast("int") * 60
                  + F.split_part(t, F.lit(":"), F.lit(2)).cast("int"))


def occurred_at(date_text: Column | str, time_text: Column | str) -> Column:
    """Timestamp of the incident: its date plus its time of day, midnight when the time is unusable."""
    day = date_of(date_text)
    minutes = F.coalesce(minutes_of(time_text), F.lit(0))
    return F.timestamp_add("MINUTE", minutes, F.to_timestamp_ntz(day))


def iso_week(date: Column | str) -> Column:
    """ISO 8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(date))


def iso_week_year(date: Column | str) -> Column:
    """ISO 8601 week-numbering year, so 2017-01-01 belongs to 2016."""
    return F.date_part(F.lit("YEAROFWEEK"), _col(date)).cast("int")


def whole_number(text: Column | str) -> Column:
    """BIGINT of a whole-number text, NULL for anything else (including overflow)."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def finite_double(text: Column | str) -> Column:
    """DOUBLE of a plain decimal text, NULL for empty, 'nan', words and infinities."""
    t = _col(text)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def usable_point(x: Column | str = "x", y: Column | str = "y") -> Column:
    """True when both coordinates are present and not NaN."""
    xc, yc = _col(x), _col(y)
    return xc.isNotNull() & yc.isNotNull() & ~F.isnan(xc) & ~F.isnan(yc)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Exact seconds between two times without a zone, whatever the session's time zone."""
    return (_col(later) - _col(earlier)).cast("interval second").cast("decimal(20,6)")


def two_digits(n: Column | str) -> Column:
    """Zero-padded two-digit text of a small integer ('7' -> '07')."""
    return F.lpad(_col(n).cast("string"), 2, "0")


# CSV with double-quote quoting: a field is either quoted (doubled quotes
# inside stand for one quote) or a run of characters without commas and quotes.
# Possessive repeats keep no way back, so the length of a field is no limit.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def csv_line_pattern(n_fields: int) -> str:
    """Regex that matches a whole CSV line of exactly ``n_fields`` well-formed fields."""
    return "^" + _CSV_FIELD + ("," + _CSV_FIELD) * (n_fields - 1) + r"\z"


def csv_fields(line: Column | str) -> Column:
    """ARRAY<STRING> of the raw fields of a well-formed CSV line, quotes still on.

    The line gets a leading comma so that every field match starts with one;
    this keeps empty fields (',a,' has three) without relying on how a regex
    engine treats empty matches.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)),
                                F.lit(",(" + _CSV_FIELD + ")"), F.lit(1))


def unquote(field: Column) -> Column:
    """Text of one CSV field: outer quotes removed, doubled quotes collapsed, empty as NULL."""
    text = F.when(field.startswith('"'),
                  F.replace(F.substring(field, F.lit(2), F.length(field) - 2),
                            F.lit('""'), F.lit('"'))).otherwise(field)
    return F.nullif(text, F.lit(""))


def strip_final_cr(line: Column | str) -> Column:
    """Line text without one final carriage return, which belongs to the line break."""
    return F.regexp_replace(_col(line), r"\r\z", "")
