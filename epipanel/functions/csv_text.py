"""Parse CSV records stored in a string column.

`from_csv` needs one schema for all rows and cannot distinguish short lines from malformed ones.
These expressions handle any number of fields, so files with different headers can share one scan.

The functions accept and return Spark SQL strings, so they can also be nested in SQL lambdas.
"""

# Tokens treated as null: the empty string and pandas' default NA values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD = r'"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|'

# Matches a line with no unterminated quotes. Scanning quote to quote is faster than field by field.
# The alternatives are text without quotes, a quote that does not start a field, or a quoted span.
_RECORD = r'\A(?:[^"]++|(?<=[^,])"|"(?:[^"]++|"")*+")*+\z'

# Matches quoted text up to an escaped (doubled) quote, or the closing quote and any trailing text.
_QUOTED_RUN = r'(?s)(?:\A")?+([^"]*+)"(?:(")|(.*))'


def split_record(line: str) -> str:
    """A line's fields as written, quotes included; null if a quote never closes.

    Only a quote at the start of a field opens one. Other quotes and backslashes are plain text.
    """
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN {line} RLIKE r'{_RECORD}'
                    THEN regexp_extract_all({line} || ',', r'({_FIELD}),', 1) END"""


def count_fields(line: str) -> str:
    """Count the fields that `split_record` would return, without splitting unquoted lines."""
    return f"""CASE WHEN NOT contains({line}, '"')
                    THEN octet_length({line}) - octet_length(replace({line}, ',')) + 1
                    WHEN {line} RLIKE r'{_RECORD}'
                    THEN regexp_count({line} || ',', r'(?:{_FIELD}),') END"""


def ends_inside_quotes(line: str) -> str:
    """Check whether a line ends inside a quoted field."""
    return f"""(contains({line}, '"') AND NOT {line} RLIKE r'{_RECORD}')"""


def stays_inside_quotes(line: str) -> str:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    with_opening_quote = f"""concat('"', {line})"""
    return (
        f"""(NOT contains({line}, '"') OR {ends_inside_quotes(with_opening_quote)})"""
    )


def is_malformed(line: str, max_fields: str) -> str:
    """Check whether a line has an unterminated quote or more than `max_fields` fields."""
    return f"coalesce({count_fields(line)} > {max_fields}, true)"


def unquote(field: str) -> str:
    """Unquote a field from `split_record`, preserving any text after the closing quote."""
    unquoted = f"regexp_replace({field}, r'{_QUOTED_RUN}', '$1$2$3')"
    return f"""if(startswith({field}, '"'), {unquoted}, {field})"""


def null_if_missing(text: str) -> str:
    """Replace the text with null if it exactly matches a missing-value token."""
    return f"if({text} IN {MISSING_TOKENS}, NULL, {text})"


def field_value(field: str) -> str:
    """Return the unquoted, untrimmed value of a field from `split_record`, or null if missing."""
    return null_if_missing(unquote(field))
