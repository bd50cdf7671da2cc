"""DuckDB reference SQL for the data-quality check queries."""

from epipanel.queries.inputs_sql import METRICS, TYPED

_OUT_OF_RANGE = (
    "(incidence_7d IS NULL OR incidence_7d < -1e-9 OR incidence_7d > 2000 + 1e-9)"
)
_ANOMALY = "(growth_7d IS NULL OR growth_7d <= 0 OR growth_7d > 10)"
_LISTED_ROWS = (
    "(SELECT list_id, t.* FROM members m JOIN typed t ON t.raw_location = m.location)"
)
_LISTED_METRICS = "(SELECT * FROM members JOIN metrics USING (location))"

# Expected results of check_report, excluding its two free-text columns.
CHECK_VERDICTS = f"""{METRICS}
    SELECT 'no_future_dates' AS check_name, 'raw' AS table_name,
           count(*) = 0 OR coalesce(max(date) <= '2024-10-29', false) AS passed,
           count(*) AS n_rows, count(*) FILTER (date > '2024-10-29') AS n_flagged
    FROM typed WHERE n_signals > 0
    UNION ALL
    SELECT 'key_completeness', 'raw',
           count(location) + count(date) = 2 * count(*) AND count(population) * 10 >= count(*) * 9,
           count(*), count(*) FILTER (location IS NULL OR date IS NULL OR population IS NULL)
    FROM typed
    UNION ALL
    SELECT 'incidence_range', 'incidence', count(*) FILTER {_OUT_OF_RANGE} = 0, count(*),
           count(*) FILTER {_OUT_OF_RANGE}
    FROM metrics
    UNION ALL
    SELECT 'growth_sanity', 'growth', true, count(*), count(*) FILTER {_ANOMALY} FROM metrics"""

CHECK_NO_FUTURE_DATES = f"""{TYPED}
    SELECT list_id, count(src_order) = 0 OR coalesce(max(date) <= '2024-10-29', false) AS passed,
           count(src_order) AS rows_used, max(date) AS max_date, DATE '2024-10-28' AS as_of,
           1 AS tolerance_days
    FROM lists LEFT JOIN (FROM {_LISTED_ROWS} WHERE n_signals > 0) USING (list_id) GROUP BY 1"""

CHECK_KEY_COMPLETENESS = f"""{TYPED}
    SELECT list_id,
           count(date) = count(src_order) AND count(population) * 10 >= count(src_order) * 9
               AS passed,
           count(src_order) AS n_rows, n_rows - count(date) AS n_missing_date,
           n_rows - count(population) AS n_missing_population
    FROM lists LEFT JOIN {_LISTED_ROWS} USING (list_id) GROUP BY 1"""

CHECK_INCIDENCE_RANGE = f"""{METRICS}
    SELECT list_id, count(date) FILTER {_OUT_OF_RANGE} = 0 AS passed, count(date) AS n_rows,
           count(date) FILTER {_OUT_OF_RANGE} AS n_violations
    FROM lists LEFT JOIN {_LISTED_METRICS} USING (list_id) GROUP BY 1"""

CHECK_GROWTH_SANITY = f"""{METRICS}
    SELECT list_id, true AS passed, count(date) AS n_rows,
           count(date) - count(growth_7d) AS n_non_finite,
           count(*) FILTER (growth_7d <= 0) AS n_non_positive,
           count(*) FILTER (growth_7d > 10) AS n_extreme
    FROM lists LEFT JOIN {_LISTED_METRICS} USING (list_id) GROUP BY 1"""

VIOLATION_SAMPLE = f"""{METRICS}
    SELECT list_id,
           (row_number() OVER (PARTITION BY list_id ORDER BY location, date))::INT AS row_no,
           location, date, incidence_daily, incidence_7d
    FROM {_LISTED_METRICS} WHERE {_OUT_OF_RANGE} QUALIFY row_no <= 10"""

INCIDENCE_OUT_OF_RANGE = f"""{METRICS}
    SELECT location, date, incidence_daily, incidence_7d,
           CASE WHEN incidence_7d < 0 THEN 'negative' WHEN incidence_7d > 0 THEN 'too_high'
                ELSE 'missing' END AS reason
    FROM metrics WHERE {_OUT_OF_RANGE}"""

GROWTH_ANOMALY_FLAGS = f"""{METRICS}
    SELECT location, date, cases_7d, cases_7d_prev, growth_7d, growth_7d IS NULL AS is_non_finite,
           (growth_7d <= 0) IS TRUE AS is_non_positive, (growth_7d > 10) IS TRUE AS is_extreme
    FROM metrics WHERE {_ANOMALY}"""
