"""Combine the results of the four data quality checks into one table, with one row per check.

The columns are check_name, table_name, passed, n_rows, n_flagged, description and `metrics`, a
JSON object holding the aggregates, the applied thresholds and any missing columns.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, to_json

from epipanel.layout import DAY_KEY
from epipanel.operators.checks import (
    SAMPLE_SIZE,
    Check,
    Inspection,
    Limits,
    input_checks,
    find_range_violations,
    output_checks,
)
from epipanel.operators.columns import missing_columns

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def check_report(
    feed: DataFrame, incidence: DataFrame, growth: DataFrame, limits: Limits
) -> DataFrame:
    """Return the four check results for a whole feed, with a sample of the first range violations.

    If the same DataFrame is passed as `incidence` and `growth`, it is validated in a single pass.
    """
    samples = {}
    if not missing_columns(incidence, (*DAY_KEY, "incidence_7d")):
        violations = find_range_violations(incidence, limits).select(
            *DAY_KEY, "incidence_7d", "reason"
        )
        sample = violations.orderBy(*DAY_KEY).limit(SAMPLE_SIZE)
        samples["incidence_range"] = sample.selectExpr(
            "sort_array(array_agg(struct(*)))"
        ).scalar()
    if incidence is growth:
        outputs = [output_checks(incidence, limits)]
    else:
        tables = {"incidence": incidence, "growth": growth}
        outputs = [
            output_checks(df, limits).of_table(name) for name, df in tables.items()
        ]
    return _union_check_results(
        [input_checks(feed, limits), *outputs], Inspection.overall, samples=samples
    )


def check_report_per_list(
    feed: DataFrame, metrics: DataFrame, limits: Limits, watchlists: DataFrame
) -> DataFrame:
    """Return the four check results for each watchlist."""
    inspections = input_checks(feed, limits, listed=True), output_checks(
        metrics, limits
    )
    return _union_check_results(
        inspections, lambda checks: checks.per_list(watchlists), ["list_id"]
    )


def check_report_per_group(
    feed: DataFrame, metrics: DataFrame, limits: Limits, groups: DataFrame
) -> DataFrame:
    """Return the four check results for each key in `groups`, such as a table of feed names."""
    inspections = input_checks(feed, limits), output_checks(metrics, limits)
    return _union_check_results(
        inspections, lambda checks: checks.per_group(groups), groups.columns
    )


def _union_check_results(
    inspections: Sequence[Inspection],
    evaluate: Callable[[Inspection], DataFrame],
    by: Sequence[str] = (),
    samples: Mapping[str, Column] | None = None,
) -> DataFrame:
    def build_results(inspection: Inspection) -> DataFrame:
        structs = [
            _build_result_struct(check, (samples or {}).get(check.name))
            for check in inspection.checks
        ]
        return evaluate(inspection).select(*by, inline(array(*structs)))

    return reduce(DataFrame.unionByName, map(build_results, inspections))


def _build_result_struct(check: Check, sample: Column | None) -> Column:
    row_count_column, flagged_count_column, *_ = check.counts
    metric_fields = [
        *check.counts,
        *check.maxima,
        *(lit(value).alias(name) for name, value in check.settings.items()),
        lit(list(check.absent)).cast("array<string>").alias("missing_columns"),
        *([] if sample is None else [sample.alias("sample")]),
    ]
    return struct(
        lit(check.name).alias("check_name"),
        lit(check.table).alias("table_name"),
        col(check.verdict).alias("passed"),
        col(row_count_column).alias("n_rows"),
        col(flagged_count_column).alias("n_flagged"),
        lit(check.description).alias("description"),
        to_json(struct(*metric_fields), _KEEP_NULLS_OPTIONS).alias("metrics"),
    )
