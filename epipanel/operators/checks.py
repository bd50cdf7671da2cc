"""Data-quality checks: two on the raw feed and two on the metrics.

A check is a set of additive counters plus a pass/fail rule on their totals. Checks on the same
table therefore run in a single pass, and one definition works for a whole table, per feed, per
watchlist and on a stream. Checks are non-blocking: bad data or a missing column is reported in
the result instead of raising an error.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lit, row_number

from epipanel.functions.numeric import TOLERANCE
from epipanel.functions.parsing import (
    with_pushdown_barrier,
    parse_date,
    parse_name,
    parse_number,
)
from epipanel.functions.rolling import date_asc_window
from epipanel.layout import DAY_KEY, SIGNAL_COLUMNS
from epipanel.operators.cleaning import Locations, filter_locations
from epipanel.operators.columns import add_missing_columns, missing_columns
from epipanel.operators.watchlists import per_list, pad_empty_groups

SAMPLE_SIZE = 10

_SIGNAL_FLAG = "_has_signal"


@dataclass(frozen=True)
class Limits:
    """Thresholds for the checks. `today` is a parameter so that reruns are reproducible."""

    today: dt.date = field(default_factory=dt.date.today)
    tolerance_days: int = 1
    max_missing_population_pct: float = 10
    min_incidence: float = 0
    max_incidence: float = 2000
    extreme_growth: float = 10

    @property
    def last_day(self) -> dt.date:
        """The latest date allowed for a row with signal values."""
        return self.today + dt.timedelta(days=self.tolerance_days)


@dataclass(frozen=True)
class Check:
    """The definition of a data-quality check on one table.

    Attributes:
        verdict: the name of the pass/fail result column.
        rule: an SQL predicate on the aggregates that must hold for the check to pass.
        counts: maps each counter to the SQL predicate for the rows it counts. The first counts
            the rows checked and the second the rows flagged.
        maxima: maps each additional aggregate to the SQL expression to take the maximum of.
        settings: the thresholds that were applied, for reporting.
        absent: required columns missing from the table. They fail any non-informational check.
    """

    name: str
    table: str
    description: str
    verdict: str
    rule: str
    counts: Mapping[str, str]
    absent: Sequence[str]
    settings: Mapping[str, object]
    maxima: Mapping[str, str] = field(default_factory=dict)
    informational: bool = False

    @property
    def passed(self) -> Column:
        """The pass/fail result, which is never null."""
        if self.absent:
            return lit(self.informational)
        return expr(f"coalesce({self.rule}, false)")


@dataclass(frozen=True)
class Inspection:
    """A table and the checks to run on it. Evaluating the checks returns one row per group.

    Each row holds all aggregates, each check's result, and the table's `missing_columns`.
    """

    rows: DataFrame
    checks: Sequence[Check]

    def of_table(self, table: str) -> "Inspection":
        """Return an inspection with only the checks for the given table."""
        return Inspection(
            self.rows, [check for check in self.checks if check.table == table]
        )

    def overall(self, by: Sequence[str] = ()) -> DataFrame:
        """Evaluate the checks on the whole table, or per `by` group. Also works on a stream."""
        return self._judge(self._tally(by))

    def per_list(self, watchlists: DataFrame) -> DataFrame:
        """Evaluate the checks per watchlist, including watchlists that match no rows."""
        partial_aggs = per_list(self._tally(["location"]), watchlists)
        return self._judge(self._add_up(partial_aggs, watchlists.select("list_id")))

    def per_group(
        self, group_keys: DataFrame, locations: Locations = None
    ) -> DataFrame:
        """Evaluate the checks on `locations` for each key in `group_keys`, including empty groups."""
        by = (
            group_keys.columns
            if locations is None
            else [*group_keys.columns, "location"]
        )
        return self._judge(
            self._add_up(filter_locations(self._tally(by), locations), group_keys)
        )

    @property
    def _counts(self) -> dict[str, str]:
        return {
            name: sql for check in self.checks for name, sql in check.counts.items()
        }

    @property
    def _maxima(self) -> dict[str, str]:
        return {
            name: sql for check in self.checks for name, sql in check.maxima.items()
        }

    def _tally(self, by: Sequence[str]) -> DataFrame:
        return self.rows.groupBy(*by).agg(
            *(expr(f"count_if({sql}) AS {name}") for name, sql in self._counts.items()),
            *(expr(f"max({sql}) AS {name}") for name, sql in self._maxima.items()),
        )

    def _add_up(self, partial_aggs: DataFrame, group_keys: DataFrame) -> DataFrame:
        grouped = pad_empty_groups(partial_aggs, group_keys).groupBy(
            *group_keys.columns
        )
        return grouped.agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in self._counts),
            *(expr(f"max({name}) AS {name}") for name in self._maxima),
        )

    def _judge(self, totals: DataFrame) -> DataFrame:
        missing = dict.fromkeys(name for check in self.checks for name in check.absent)
        results = {check.verdict: check.passed for check in self.checks}
        return totals.withColumns({**results, "missing_columns": _names(missing)})


def _names(names: Sequence[str]) -> Column:
    return lit(list(names)).cast("array<string>")


def signals(feed: DataFrame) -> list[Column]:
    """Return the signal columns present in the feed, parsed as numbers."""
    present = set(feed.columns)
    return [parse_number(name) for name in SIGNAL_COLUMNS if name in present]


def _has_signal(feed: DataFrame) -> Column:
    if (_SIGNAL_FLAG, "boolean") in feed.dtypes:
        return col(_SIGNAL_FLAG)
    signal_columns = signals(feed)
    return coalesce(*signal_columns).isNotNull() if signal_columns else lit(True)


def with_has_signal(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` plus a flag that the checks use in place of the signal columns."""
    return feed.select(*columns, _has_signal(feed).alias(_SIGNAL_FLAG))


def with_check_columns(feed: DataFrame) -> DataFrame:
    """Parse `date` and add the flags used by the input checks. `location` is left unchanged.

    Without signal columns, placeholder rows cannot be detected, so `has_signal` is always true.
    """
    padded = add_missing_columns(
        feed, dict.fromkeys((*DAY_KEY, "population"), "string")
    )
    return padded.withColumns(
        {
            "date": parse_date("date"),
            "has_location": parse_name("location").isNotNull(),
            "has_population": parse_number("population").isNotNull(),
            "has_signal": _has_signal(feed),
        }
    )


def filter_signal_rows(feed: DataFrame, limits: Limits) -> DataFrame:
    """Keep rows with a signal value, parse `date`, and add `n_signals` and `is_future`."""
    signal_columns = signals(feed)
    n_signals = sum(
        (column.isNotNull().cast("int") for column in signal_columns), lit(0)
    )
    return (
        feed.withColumn("n_signals", with_pushdown_barrier(n_signals))
        .filter("n_signals > 0" if signal_columns else "true")
        .withColumn("date", parse_date("date"))
        .withColumn("is_future", col("date") > limits.last_day)
    )


def input_checks(
    feed: DataFrame, limits: Limits, *, listed: bool = False, today: str | None = None
) -> Inspection:
    """Build the raw-feed checks. Duplicates are counted, and lists match on untrimmed names.

    Args:
        listed: whether only listed locations will be checked. If so, a blank name is not missing.
        today: a date column among the grouping keys, to use instead of `limits.today`.
    """
    as_of = today or f"DATE'{limits.today}'"
    no_future_dates = Check(
        name="no_future_dates",
        table="raw",
        description=f"Rows with figures are dated at most {limits.tolerance_days} day(s) ahead",
        verdict="dates_passed",
        rule="n_signal_rows = 0 OR (n_future = 0 AND max_date IS NOT NULL)",
        counts={
            "n_signal_rows": "has_signal",
            "n_future": f"has_signal AND date > date_add({as_of}, {limits.tolerance_days})",
        },
        maxima={"max_date": "CASE WHEN has_signal THEN date END"},
        absent=missing_columns(feed, DAY_KEY),
        settings={"as_of": limits.today, "tolerance_days": limits.tolerance_days},
    )
    no_location = "location IS NULL" if listed else "NOT has_location"
    allowed_pct = limits.max_missing_population_pct
    key_completeness = Check(
        name="key_completeness",
        table="raw",
        description=f"No row lacks location or date, and at most {allowed_pct}% lack population",
        verdict="keys_passed",
        rule=f"""n_missing_location + n_missing_date = 0
                 AND n_missing_population * 100 <= n_rows * {allowed_pct}""",
        counts={
            "n_rows": "true",
            "n_incomplete": f"{no_location} OR date IS NULL OR NOT has_population",
            "n_missing_location": no_location,
            "n_missing_date": "date IS NULL",
            "n_missing_population": "NOT has_population",
        },
        absent=missing_columns(feed, (*DAY_KEY, "population")),
        settings={"max_missing_population_pct": allowed_pct},
    )
    return Inspection(with_check_columns(feed), (no_future_dates, key_completeness))


def _range_violation_reason(limits: Limits) -> str:
    return f"""CASE WHEN incidence_7d IS NULL OR isnan(incidence_7d) THEN 'missing'
                    WHEN incidence_7d < double('{limits.min_incidence - TOLERANCE}') THEN 'negative'
                    WHEN incidence_7d > double('{limits.max_incidence + TOLERANCE}') THEN 'too_high'
               END"""


def _growth_flags(limits: Limits) -> dict[str, str]:
    """Return independent anomaly predicates that are never null. NaN matches only `non_finite`."""
    return {
        "non_finite": "NOT coalesce(abs(growth_7d) < double('Infinity'), false)",
        "non_positive": "coalesce(growth_7d <= 0, false)",
        "extreme": f"coalesce(nanvl(growth_7d, NULL) > {limits.extreme_growth}, false)",
    }


def output_checks(metrics: DataFrame, limits: Limits) -> Inspection:
    """Build the checks for unrounded metrics."""
    bounds = {
        "min_incidence": limits.min_incidence,
        "max_incidence": limits.max_incidence,
    }
    incidence_range = Check(
        name="incidence_range",
        table="incidence",
        description="Every 7-day incidence is present and in [{}, {}]".format(
            *bounds.values()
        ),
        verdict="range_passed",
        rule="n_violations = 0",
        counts={
            "n_rows": "true",
            "n_violations": f"{_range_violation_reason(limits)} IS NOT NULL",
        },
        absent=missing_columns(metrics, ["incidence_7d"]),
        settings=bounds,
    )
    flags = _growth_flags(limits)
    growth_sanity = Check(
        name="growth_sanity",
        table="growth",
        description="For information: growth factors that are missing, non-positive or extreme",
        verdict="growth_passed",
        rule="true",
        counts={
            "n_rows": "true",
            "n_anomalies": " OR ".join(flags.values()),
            **{f"n_{name}": condition for name, condition in flags.items()},
        },
        absent=missing_columns(metrics, ["growth_7d"]),
        settings={"extreme_growth": limits.extreme_growth},
        informational=True,
    )
    padded = add_missing_columns(
        metrics, {"incidence_7d": "double", "growth_7d": "double"}
    )
    return Inspection(padded, (incidence_range, growth_sanity))


def find_range_violations(incidence: DataFrame, limits: Limits) -> DataFrame:
    """Return rows that fail the range check, with the `reason`: missing, negative or too_high."""
    flagged = incidence.withColumn("reason", expr(_range_violation_reason(limits)))
    return flagged.filter("reason IS NOT NULL")


def find_growth_anomalies(growth: DataFrame, limits: Limits) -> DataFrame:
    """Return rows flagged by the growth check, with one boolean column per anomaly type."""
    flags = {
        f"is_{name}": expr(condition)
        for name, condition in _growth_flags(limits).items()
    }
    return growth.withColumns(flags).filter(" OR ".join(flags))


def sample_violations_per_list(
    incidence: DataFrame, watchlists: DataFrame, limits: Limits, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each watchlist's first `size` range violations, ordered by location and date.

    No watchlist needs more than the first `size` rows of a location, so only those are joined.
    """
    earliest = (
        find_range_violations(incidence, limits)
        .withColumn("row_no", row_number().over(date_asc_window()))
        .filter(col("row_no") <= size)
    )
    watchlist_window = Window.partitionBy("list_id").orderBy(*DAY_KEY)
    ranked = per_list(earliest, watchlists).withColumn(
        "row_no", row_number().over(watchlist_window)
    )
    return ranked.filter(col("row_no") <= size)
