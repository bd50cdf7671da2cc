"""Parse and validate CSV feeds landed as two tables, where each file has its own header.

`files` lists the copies of each feed: file_id, feed_name, preference and header_line, which is
null for a missing file. `lines` holds their records: file_id, line_no and line_text.

All files are processed in one scan, and the lines of a large file stay distributed across tasks.
Headers are resolved once per file, so each line only needs to be split and indexed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    desc,
    elt,
    expr,
    first,
    get,
    isnull,
    lit,
    lower,
    map_from_arrays,
    transform,
    translate,
    when,
)

from epipanel.functions.csv_text import (
    count_fields,
    field_value,
    is_malformed,
    null_if_missing,
    split_record,
    unquote,
)
from epipanel.functions.parsing import WHITE_SPACE, with_pushdown_barrier, parse_number
from epipanel.layout import ALIASES, REQUIRED_COLUMNS, STANDARD_COLUMNS
from epipanel.operators.skew import can_broadcast
from epipanel.sources.csv_files import MAX_STUB_BYTES

_LINE_KEY = ("file_id", "line_no")
_INTEGER_PATTERN = r"(?U)^\s*+[+-]?[0-9]{1,18}+\s*+\z"


def parse_headers(files: DataFrame) -> DataFrame:
    """Parse each file's header into arrays of names, which are null if it is missing or malformed.

    Adds `source_names` (raw names), `column_names` (harmonized names), `collisions` (names that
    are duplicated after normalization) and `header_problem` (absent, malformed, colliding or
    null).
    """
    problem = """CASE WHEN header_line IS NULL THEN 'absent'
                      WHEN source_names IS NULL THEN 'malformed'
                      WHEN array_size(collisions) > 0 THEN 'colliding' END"""
    duplicates = "filter(_names, (name, i) -> array_position(_names, name) <= i)"
    source_names = (
        f"transform({split_record('header_line')}, name -> {unquote('name')})"
    )
    return (
        files.withColumn("source_names", expr(source_names))
        .withColumn(
            "_names",
            with_pushdown_barrier(transform("source_names", _normalize_column_name)),
        )
        .withColumn("collisions", expr(f"array_sort(array_distinct({duplicates}))"))
        .withColumns(
            {"column_names": _resolve_aliases(), "header_problem": expr(problem)}
        )
        .drop("_names")
    )


def _normalize_column_name(name: Column) -> Column:
    return translate(lower(btrim(name, lit(WHITE_SPACE))), " ", "_")


def _resolve_aliases() -> Column:
    """Replace each standard column's highest-priority match in `_names` with its standard name."""
    when_clauses = " ".join(
        f"WHEN get(array_intersect({_to_sql_array((target, *aliases))}, _names), 0) THEN '{target}'"
        for target, aliases in ALIASES.items()
    )
    return expr(f"transform(_names, name -> CASE name {when_clauses} ELSE name END)")


def _to_sql_array(names: Sequence[str]) -> str:
    return "array(" + ", ".join(f"'{name}'" for name in names) + ")"


def explode_header_columns(files: DataFrame) -> DataFrame:
    """Return one row per harmonized column of each valid header.

    Missing standard columns are appended with a null `source_name`.
    """
    all_columns = f"array_union(column_names, {_to_sql_array(STANDARD_COLUMNS)})"
    return (
        parse_headers(files)
        .selectExpr("*", f"posexplode(if(header_problem IS NULL, {all_columns}, NULL))")
        .selectExpr(
            "file_id",
            "pos + 1 AS column_no",
            "get(source_names, pos) AS source_name",
            "col AS column_name",
        )
    )


def find_header_errors(files: DataFrame) -> DataFrame:
    """Return the files whose header cannot be harmonized, each with an `error` message."""
    message = """CASE header_problem
        WHEN 'malformed' THEN 'A quote in the header never closes'
        WHEN 'colliding'
        THEN 'Column names collide once normalised: ' || array_join(collisions, ', ') END"""
    errors = parse_headers(files).selectExpr(
        "file_id", "feed_name", f"{message} AS error"
    )
    return errors.filter("error IS NOT NULL")


def find_missing_columns(
    files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """List the required columns each file lacks after alias resolution, using only its header."""
    missing = (
        f"array_except({_to_sql_array(required)}, coalesce(column_names, array()))"
    )
    return (
        parse_headers(files)
        .selectExpr(
            "file_id", "feed_name", f"array_join({missing}, ',') AS missing_columns"
        )
        .withColumn("complete", col("missing_columns") == "")
    )


def join_headers(lines: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Join non-empty lines to their header and add `is_malformed` (true if there is no header).

    Headers are broadcast when small enough, to avoid shuffling the lines. Otherwise, adaptive
    query execution handles skew by splitting a large file's lines across tasks.
    """
    headers = headers.withColumn("width", array_size("source_names"))
    return (
        lines.filter(col("line_text") != "")
        .join(broadcast(headers) if can_broadcast(headers) else headers, "file_id", how)
        .withColumn("is_malformed", expr(is_malformed("line_text", "width")))
    )


def malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed against their file's header, with the `reason`."""
    headers = parse_headers(files).filter("source_names IS NOT NULL")
    reason = (
        f"if({count_fields('line_text')} IS NULL, 'unclosed_quote', 'too_many_fields')"
    )
    malformed = join_headers(lines, headers).filter("is_malformed")
    return malformed.selectExpr(*_LINE_KEY, f"{reason} AS reason", "line_text")


def scan_fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Explode each well-formed line into one row per header column, with its value as a string."""
    return (
        join_headers(lines, parse_headers(files))
        .filter("NOT is_malformed")
        .withColumn("fields", expr(split_record("line_text")))
        .selectExpr(*_LINE_KEY, "fields", "posexplode(source_names)")
        .selectExpr(
            *_LINE_KEY,
            "pos + 1 AS column_no",
            "col AS column_name",
            "get(fields, pos) AS field_value",
        )
        .transform(_parse_field_values, ["field_value"])
    )


def _parse_field_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply `field_value` to columns step by step, so that no step is evaluated twice."""
    for step in (unquote, null_if_missing):
        rows = rows.withColumns({name: expr(step(name)) for name in columns})
    return rows


def infer_types(fields: DataFrame) -> DataFrame:
    """Infer each column's type from all of its values in the output of `scan_fields`.

    Integer columns without nulls are bigint, other numeric or all-null columns are double, and
    the rest are string.
    """
    value = col("field_value")
    type_rank = F.max(
        when(value.isNull(), 2)
        .when(value.rlike(_INTEGER_PATTERN), 1)
        .when(parse_number("field_value").isNotNull(), 2)
        .otherwise(3)
    )
    return fields.groupBy("file_id", "column_no", "column_name").agg(
        elt(type_rank, lit("bigint"), lit("double"), lit("string")).alias(
            "inferred_type"
        ),
        count(value).alias("n_values"),
        count_if(value.isNull()).alias("n_missing"),
    )


def validate_copies(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each copy's `problem`: absent, too_small, colliding, malformed, or null if it is usable.

    Every line is validated, but only per-file aggregates are shuffled.
    """
    with_field_counts = lines.withColumn("n_fields", expr(count_fields("line_text")))
    file_stats = with_field_counts.groupBy("file_id").agg(
        expr("sum(octet_length(line_text) + 1) AS body_bytes"),
        expr("max(n_fields) AS most_fields"),
        expr("bool_or(n_fields IS NULL) AS has_open_quote"),
    )
    problem = f"""CASE
        WHEN header_line IS NULL THEN 'absent'
        WHEN octet_length(header_line) + 1 + coalesce(body_bytes, 0) <= {MAX_STUB_BYTES}
            THEN 'too_small'
        WHEN header_problem IS NOT NULL THEN header_problem
        WHEN has_open_quote OR most_fields > array_size(source_names) THEN 'malformed' END"""
    files_with_stats = parse_headers(files).join(file_stats, "file_id", "left")
    return files_with_stats.select(*files.columns, expr(problem).alias("problem"))


def find_stale_copies(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each feed's chosen and newest usable copies when they differ, flagged by `is_newest`.

    A null `fetched_at` sorts as oldest. Ties are broken by preference, then file_id.
    """
    window = Window.partitionBy("feed_name")
    chosen = first("file_id").over(window.orderBy("preference", "file_id"))
    newest = first("file_id").over(
        window.orderBy(desc("fetched_at"), "preference", "file_id")
    )
    flags = {
        "is_chosen": col("file_id") == chosen,
        "is_newest": col("file_id") == newest,
    }
    usable = validate_copies(files, lines).filter("problem IS NULL").withColumns(flags)
    return usable.filter("is_chosen != is_newest").select(*files.columns, "is_newest")


def choose_copies(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each copy's `status`: chosen, not_tried, or the reason it was rejected.

    A feed's copies are ordered by preference, then file_id, and the first usable one is chosen
    regardless of its age.
    """
    preference_window = Window.partitionBy("feed_name").orderBy("preference", "file_id")
    n_prior_usable = count_if(isnull("problem")).over(
        preference_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    status_if_tried = coalesce("problem", lit("chosen"))
    status = when(n_prior_usable > 0, "not_tried").otherwise(status_if_tried)
    return validate_copies(files, lines).select(*files.columns, status.alias("status"))


def find_unusable_feeds(copies: DataFrame) -> DataFrame:
    """Return the feeds for which `choose_copies` found no usable copy, with an `error` message."""
    reasons = "array_join(array_sort(collect_set(status)), ', ')"
    feeds = copies.groupBy("feed_name").agg(
        expr("count(*) AS n_copies"),
        expr(f"'No usable copy: ' || {reasons} AS error"),
        expr("bool_or(status = 'chosen') AS is_served"),
    )
    return feeds.filter("NOT is_served").drop("is_served")


def harmonize_lines(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply `join_headers`, split each line into `fields` and extract the given standard columns.

    A column is null if the file does not have it or the line has too few fields.
    """
    indexes = {
        f"at_{c}": expr(f"int(array_position(column_names, '{c}')) - 1")
        for c in columns
    }
    return (
        join_headers(lines, headers.withColumns(indexes), how)
        .withColumn("fields", with_pushdown_barrier(expr(split_record("line_text"))))
        .withColumns({name: get("fields", f"at_{name}") for name in columns})
        .transform(_parse_field_values, columns)
    )


def read_chosen_copies(
    copies: DataFrame, lines: DataFrame, columns: Sequence[str] = STANDARD_COLUMNS
) -> DataFrame:
    """Parse each feed's chosen copy into harmonized string columns.

    Requested `columns` that a file lacks are null. The file's remaining columns go in the
    `other_columns` map, which Spark prunes if unused. Pass `copies` as a materialized table, so
    that Spark knows its size and can join it without shuffling the lines.
    """
    other_names = f"array_except(column_names, {_to_sql_array(columns)})"
    other_positions = (
        "transform(other_names, name -> int(array_position(column_names, name)) - 1)"
    )
    headers = (
        parse_headers(copies.filter("status = 'chosen'"))
        .withColumn("other_names", expr(other_names))
        .withColumn("other_positions", expr(other_positions))
    )
    other_values = expr(
        f"transform(other_positions, i -> {field_value('get(fields, i)')})"
    )
    other_columns = map_from_arrays("other_names", other_values).alias("other_columns")
    harmonized = harmonize_lines(lines, headers, columns)
    return harmonized.select("feed_name", *_LINE_KEY, *columns, other_columns)
