"""DuckDB reference SQL for the comparison queries."""

from epipanel.queries.inputs_sql import (
    METRICS,
    TYPED,
    build_latest_sql,
    build_metrics_sql,
    build_panel_sql,
    round3_sql,
    snap_to_zero_sql,
)

LATEST_SUMMARY = f"{METRICS} SELECT * FROM latest ORDER BY location"

LATEST_SUMMARY_MISSING_METRIC = f"""{METRICS},
    listed AS (SELECT * FROM latest WHERE location IN (SELECT location FROM members))
    SELECT location, latest.last_data_date, listed.incidence_date, listed.incidence_7d,
           NULL::DATE AS growth_date, NULL::DOUBLE AS growth_7d, NULL::DOUBLE AS cases_7d,
           NULL::DOUBLE AS cases_7d_prev
    FROM latest LEFT JOIN listed USING (location)"""

SUMMARY_AS_KNOWN = f"""{TYPED},
    known AS (
        SELECT month::DATE AS known_on, keyed.*
        FROM generate_series(DATE '2023-10-01', DATE '2024-11-01', INTERVAL 1 MONTH) months(month)
        JOIN keyed ON received_at < month),
    panel AS ({build_panel_sql("known", "known_on,")}),
    metrics AS ({build_metrics_sql("panel", "known_on,")}),
    latest AS ({build_latest_sql("metrics", "known_on,")}),
    sizes AS (SELECT known_on, location, count(*) AS n_days FROM panel GROUP BY ALL)
    SELECT known_on, location, n_days, last_data_date, incidence_7d, growth_7d, cases_7d
    FROM latest JOIN sizes USING (known_on, location)"""


def pivot_sql(value: str) -> str:
    """Build SQL that pivots a column of `metrics` for the two compared locations."""
    return f"""
        SELECT date, max({round3_sql(value)}) FILTER (location = 'Brovanda') AS brovanda,
               max({round3_sql(value)}) FILTER (location = 'Keltuvia') AS keltuvia
        FROM metrics WHERE location IN ('Brovanda', 'Keltuvia') AND {value} IS NOT NULL
        GROUP BY date ORDER BY date"""


COMPARE_INCIDENCE = METRICS + pivot_sql("incidence_7d")

COMPARE_GROWTH = METRICS + pivot_sql("growth_7d")

PIVOT_LAST = f"""{TYPED}
    SELECT date, arg_max(new_cases, src_order) FILTER (location = 'Brovanda') AS brovanda,
           arg_max(new_cases, src_order) FILTER (location = 'Keltuvia') AS keltuvia
    FROM keyed WHERE location IN ('Brovanda', 'Keltuvia') AND new_cases IS NOT NULL GROUP BY date"""

COMPARE_WATCHLISTS = f"""{METRICS},
    cells AS (
        SELECT location, date, 'incidence_7d' AS metric, incidence_7d AS value FROM metrics
        UNION ALL SELECT location, date, 'growth_7d', growth_7d FROM metrics)
    SELECT list_id, metric, date, list(location ORDER BY location) AS locations,
           list({round3_sql("value")} ORDER BY location) AS cells
    FROM members JOIN cells USING (location) WHERE value IS NOT NULL GROUP BY ALL"""

_PAIRS = f"""{METRICS},
    pairs AS (
        SELECT DISTINCT a.location AS location_a, b.location AS location_b
        FROM members a JOIN members b ON a.list_id = b.list_id AND a.location < b.location),
    points AS (
        SELECT location, date, {round3_sql("incidence_7d")} AS value FROM metrics
        WHERE incidence_7d IS NOT NULL)"""

_CORRELATION = """
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)"""

WATCHLIST_PAIR_COMPARISON = f"""{_PAIRS}
    SELECT location_a, location_b, count(*) AS n_days, {snap_to_zero_sql("avg(a.value)")} AS mean_a,
           {snap_to_zero_sql("avg(b.value)")} AS mean_b, count(*) FILTER (a.value > b.value) AS days_a_higher,
           count(*) FILTER (b.value > a.value) AS days_b_higher,
           {snap_to_zero_sql(_CORRELATION)} AS correlation
    FROM pairs JOIN points a ON a.location = location_a
    JOIN points b ON b.location = location_b AND b.date = a.date
    GROUP BY ALL"""

PAIR_LEAD_LAG = f"""{_PAIRS},
    shifted AS (SELECT *, unnest(range(-14, 15))::INT AS lag_days FROM points),
    lags AS (
        SELECT location_a, location_b, lag_days, {_CORRELATION} AS correlation, count(*) AS n_days
        FROM pairs JOIN shifted a ON a.location = location_a
        JOIN points b ON b.location = location_b AND b.date = a.date + lag_days
        GROUP BY ALL)
    SELECT * FROM lags WHERE n_days >= 28 AND correlation IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY location_a, location_b
                                   ORDER BY round(correlation, 9) DESC, abs(lag_days), lag_days)"""

SYNCHRONIZED_GROUPS = f"""
    WITH RECURSIVE compared AS MATERIALIZED ({WATCHLIST_PAIR_COMPARISON}),
    ends AS (
        SELECT unnest([location_a, location_b]) AS here, unnest([location_b, location_a]) AS there,
               n_days >= 28 AND round(correlation, 9) >= 0.8 AS is_link
        FROM compared),
    reach(location, reached) AS (
        SELECT here, here FROM ends
        UNION SELECT location, there FROM reach JOIN ends ON reached = here AND is_link)
    SELECT location, min(reached) AS group_name,
           count(*) OVER (PARTITION BY min(reached)) AS group_size
    FROM reach GROUP BY location"""
