"""Parse names, dates and numbers from strings. Invalid values become null instead of raising.

Spark's casts are too lenient for raw feeds: they accept `12d` as a number and `2024-03-01 approx`
as a date, and `trim` removes only ASCII spaces. Each value is therefore validated against a regex
before casting. Most values are already clean and take a fast path that skips the full regex.

The functions take a column name. Values in already-typed columns are preserved.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

ISO_DATE = "yyyy-MM-dd"

# Unicode whitespace characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_SPACE = r"\p{IsWhite_Space}*+"
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_TIME = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_DATE_FIELDS = {"yyyy": r"(?!0000)\d\d\d\d", "MM": r"\d\d", "dd": r"\d\d"}
_ISO_DAY = "-".join(_DATE_FIELDS.values())


def quoted(name: str) -> str:
    """Quote a column name for SQL and `select`, handling embedded dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that downstream filters reuse its result.

    Predicate pushdown inlines a projection's expressions into the filter, which would reparse the
    text for every reference. Spark does not push filters on a generator's output below it.
    """
    return explode(array(value))


def _cast_to_string(column: str) -> str:
    return f"CAST({quoted(column)} AS STRING)"


def _full_match_pattern(pattern: str) -> str:
    return rf"^{_SPACE}{pattern}{_SPACE}\z"


def parse_name(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null for blank values."""
    text = _cast_to_string(column)
    # ASCII text that starts and ends with a visible character needs no trimming.
    is_trimmed = f"{text} >= '!' AND len({text}) = octet_length({text}) AND substr({text}, -1) >= '!'"
    return expr(f"if({is_trimmed}, {text}, nullif(btrim({text}, '{WHITE_SPACE}'), ''))")


def parse_number(column: str) -> Column:
    """Parse a finite ASCII number, with optional sign, decimal point and exponent, as a double."""
    text = _cast_to_string(column)
    pattern = _full_match_pattern(f"({_NUMBER})")
    number_text = rf"""
        CASE WHEN {text} RLIKE r'^[\d.]++\z' THEN {text}
             WHEN {text} RLIKE r'{pattern}' THEN regexp_extract({text}, r'{pattern}', 1)
        END"""
    # Modulo infinity preserves finite values and turns overflows, such as 1e999, into NaN.
    # A comparison would duplicate the parsing and push the generated code past the JIT size limit.
    return expr(f"nanvl(try_cast({number_text} AS DOUBLE) % double('Infinity'), NULL)")


def parse_date(column: str, date_format: str = ISO_DATE) -> Column:
    """Parse a valid calendar date in `date_format`: yyyy, MM and dd with any separators.

    An ISO date may be followed by a space or `T` and a valid HH:mm:ss, which is dropped. The
    format is never inferred from the data, so the result does not depend on row order.
    """
    if date_format != ISO_DATE:
        return _parse_formatted_date(column, date_format)
    text = _cast_to_string(column)
    pattern = _full_match_pattern(f"({_ISO_DAY}){_TIME}")
    return expr(rf"""
        try_cast(CASE WHEN {text} RLIKE r'^{_ISO_DAY}\z' THEN {text}
                      ELSE regexp_extract({text}, r'{pattern}', 1)
                 END AS DATE)""")


def parse_timestamp(column: str) -> Column:
    """Parse an ISO date and optional time as `timestamp_ntz`, defaulting to midnight."""
    pattern = _full_match_pattern(f"({_ISO_DAY}{_TIME})")
    return regexp_extract(expr(_cast_to_string(column)), pattern, 1).try_cast(
        "timestamp_ntz"
    )


def _parse_formatted_date(column: str, date_format: str) -> Column:
    parts = re.split("(yyyy|MM|dd)", date_format)
    separators, fields = parts[::2], parts[1::2]
    if sorted(fields) != sorted(_DATE_FIELDS) or any(
        map(str.isalpha, "".join(separators))
    ):
        raise ValueError(
            f"A date format is yyyy, MM and dd with separators, not {date_format!r}"
        )
    date_regex = "".join(
        f"({_DATE_FIELDS[p]})" if p in _DATE_FIELDS else re.escape(p) for p in parts
    )
    iso_replacement = "-".join(f"${fields.index(field) + 1}" for field in _DATE_FIELDS)
    text = expr(_cast_to_string(column))
    pattern = _full_match_pattern(date_regex)
    iso_text = when(text.rlike(pattern), regexp_replace(text, pattern, iso_replacement))
    return iso_text.try_cast("date")


def date_range_label(start_date: Column, end_date: Column) -> Column:
    """Format a range as `yyyy-MM-dd HH:mm:ss -> yyyy-MM-dd HH:mm:ss`; `(empty)` if a date is null."""
    start, end = (
        date.cast("timestamp_ntz").cast("string") for date in (start_date, end_date)
    )
    return coalesce(concat(start, lit(" -> "), end), lit("(empty)"))
