"""Shared DuckDB SQL fragments for the `_sql` modules: string parsing, the panel and its metrics."""

from epipanel.layout import SIGNAL_COLUMNS

_WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x{85}]"


def strip_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def full_match_sql(expr: str, pattern: str) -> str:
    """Build SQL that checks whether the stripped string fully matches a regex."""
    return f"regexp_full_match({strip_sql(expr)}, '{pattern}')"


def name(expr: str) -> str:
    """Build SQL that strips a string and converts blanks to null."""
    return f"nullif({strip_sql(expr)}, '')"


def number(expr: str) -> str:
    """Build SQL that parses a finite ASCII decimal, returning null if invalid."""
    value = f"try_cast({strip_sql(expr)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if({full_match_sql(expr, pattern)} AND isfinite({value}), {value}, NULL)"


def day(expr: str) -> str:
    """Build SQL that parses an ISO date with an optional time, returning null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    value = f"try_cast(left({strip_sql(expr)}, 10) AS DATE)"
    return f"if({full_match_sql(expr, pattern)} AND year({value}) > 0, {value}, NULL)"


def round3_sql(value: str) -> str:
    """Build SQL that rounds to three decimals: scale by 1000, round half to even, scale back."""
    return f"(round_even({value} * 1000, 0) / 1000 + 0.0)"


def snap_to_zero_sql(value: str) -> str:
    """Build SQL that replaces values within 1e-9 of zero with zero."""
    return f"if(abs({value}) <= 1e-9, 0.0, {value})"


def build_panel_sql(typed_table: str, by: str = "", measure: str = "new_cases") -> str:
    """Build SQL that keeps the first report per location and date, then drops incomplete rows.

    `by` lists additional key columns, each followed by a comma.
    """
    return f"""
        SELECT {by} location, date, {measure}, population,
               coalesce(people_vaccinated, 0) AS people_vaccinated
        FROM {typed_table} WHERE location IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {by} location, date ORDER BY src_order) = 1
            AND {measure} IS NOT NULL AND population IS NOT NULL"""


def build_metrics_sql(
    panel_table: str, by: str = "", measure: str = "new_cases"
) -> str:
    """Build SQL that adds incidence and growth metrics to a panel."""
    window_spec = f"PARTITION BY {by} location ORDER BY date"
    return f"""
        SELECT *, if(cases_7d_prev > 0, cases_7d / cases_7d_prev, NULL) AS growth_7d FROM (
            SELECT *, lag(cases_7d, 7) OVER ({window_spec}) AS cases_7d_prev FROM (
                SELECT *, {snap_to_zero_sql("avg(incidence_daily) OVER week")} AS incidence_7d,
                       if(abs(sum({measure}) OVER week) <= sum(abs({measure})) OVER week * 1e-14,
                          0.0, sum({measure}) OVER week) AS cases_7d
                FROM (SELECT *, {measure} / nullif(population, 0) * 100000 AS incidence_daily
                      FROM {panel_table})
                WINDOW week AS ({window_spec} ROWS 6 PRECEDING)))"""


def build_latest_sql(metrics_table: str, by: str = "") -> str:
    """Build SQL that selects the latest metrics for each location."""
    return f"""
        SELECT {by} location, date AS last_data_date, date AS incidence_date,
               {round3_sql("incidence_7d")} AS incidence_7d, date AS growth_date,
               {round3_sql("growth_7d")} AS growth_7d, cases_7d, cases_7d_prev
        FROM {metrics_table} QUALIFY date = max(date) OVER (PARTITION BY {by} location)"""


# Each fragment starts a WITH clause and includes the CTEs of the preceding fragments.
TYPED = f"""
    WITH members AS (SELECT DISTINCT list_id, location FROM watchlists WHERE location IS NOT NULL),
    lists AS (SELECT DISTINCT list_id FROM watchlists),
    parsed AS (
        SELECT src_order, location AS raw_location, date AS raw_date, received_at,
               {name("location")} AS location, {day("date")} AS date,
               {name("continent")} AS continent,
               {", ".join(f"{number(c)} AS {c}" for c in ("population", *SIGNAL_COLUMNS))}
        FROM daily_reports),
    typed AS (
        SELECT *, {" + ".join(f"({c} IS NOT NULL)::INT" for c in SIGNAL_COLUMNS)} AS n_signals
        FROM parsed),
    keyed AS (SELECT * FROM typed WHERE location IS NOT NULL AND date IS NOT NULL),
    firsts AS (
        SELECT *, count(*) OVER same_day AS n_reports FROM keyed
        WINDOW same_day AS (PARTITION BY location, date)
        QUALIFY src_order = min(src_order) OVER same_day)"""
PANEL = f"{TYPED}, panel AS ({build_panel_sql('typed')})"
METRICS = f"{PANEL}, metrics AS ({build_metrics_sql('panel')}), latest AS ({build_latest_sql('metrics')})"

METRIC_SELECT_LIST = (
    "location, date, incidence_daily, incidence_7d, cases_7d, cases_7d_prev, growth_7d"
)
