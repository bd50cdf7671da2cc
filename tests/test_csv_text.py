"""Tests for parsing a column of CSV lines, checked against a character-level reference parser."""

import itertools

from epipanel.functions import csv_text
from tests.support import table


def parse_line_reference(line):
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closing"
        elif state != "quoted" and character == ",":
            fields.append("")
            state = "start"
        elif state == "start" and character == '"':
            state = "quoted"
        else:
            fields[-1] += character
            stays_quoted = state == "quoted" or (
                state == "closing" and character == '"'
            )
            state = "quoted" if stays_quoted else "plain"
    return None if state == "quoted" else fields


def split(spark, lines):
    fields_expr = (
        f"transform({csv_text.split_record('line')}, f -> {csv_text.unquote('f')})"
    )
    df = table(spark, "line string", zip(lines))
    return df.selectExpr("line", fields_expr, csv_text.count_fields("line")).collect()


def test_all_short_lines_match_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    for line, fields, n_fields in split(spark, lines):
        assert fields == parse_line_reference(line), line
        assert n_fields == (None if fields is None else len(fields)), line


def test_very_long_lines_are_not_truncated(spark):
    lines = ['a,"' + 'x,""' * 200_000 + '",b', '"' + 'x""' * 200_000, '"a",' * 50_000]
    expected = [["a", 'x,"' * 200_000, "b"], None, ["a"] * 50_000 + [""]]
    assert [fields for _, fields, _ in split(spark, lines)] == expected


def test_null_tokens_require_exact_match(spark):
    fields = ["NA", '"NA"', '""', "#N/A N/A", " NA", "na", "0"]
    values = (
        table(spark, "f string", zip(fields))
        .selectExpr(csv_text.field_value("f"))
        .collect()
    )
    assert [row[0] for row in values] == [None, None, None, None, " NA", "na", "0"]
