"""Expected streaming output tables after all input has been processed, in DuckDB SQL."""

from epipanel.layout import STANDARD_COLUMNS
from epipanel.queries.comparisons_sql import LATEST_SUMMARY
from epipanel.queries.feeds_sql import FILES
from epipanel.queries.inputs_sql import METRIC_SELECT_LIST, METRICS, PANEL, TYPED
from epipanel.queries.updates_sql import UPSERT_REVISIONS

STREAM_INGEST_LINES = f"""{FILES},
    statuses AS (
        SELECT file_id, line_no,
               CASE WHEN NOT has_header OR file_id IN (FROM colliding) THEN 'bad_header'
                    WHEN reason IS NOT NULL THEN 'malformed' ELSE 'ok' END AS status
        FROM lines)
    SELECT statuses.*,
           {", ".join(f"if(status = 'ok', {c}, NULL) AS {c}" for c in STANDARD_COLUMNS)}
    FROM statuses LEFT JOIN records USING (file_id, line_no)"""

STREAM_CLEAN_PANEL = f"""{PANEL}
    SELECT panel.*, src_order FROM panel JOIN firsts USING (location, date)"""

STREAM_METRICS = f"{METRICS} SELECT {METRIC_SELECT_LIST} FROM metrics"

STREAM_LATEST_SUMMARY = LATEST_SUMMARY

STREAM_UPSERT_REVISIONS = UPSERT_REVISIONS

STREAM_INPUT_CHECKS = f"""{TYPED}
    SELECT received_at::DATE AS received_day, count(*) AS n_rows,
           n_rows - count(location) AS n_missing_location, n_rows - count(date) AS n_missing_date,
           n_rows - count(population) AS n_missing_population,
           n_missing_location + n_missing_date = 0 AND n_missing_population * 10 <= n_rows
               AS keys_passed,
           count(*) FILTER (n_signals > 0) AS n_signal_rows,
           max(date) FILTER (n_signals > 0) AS max_date,
           n_signal_rows = 0 OR coalesce(max_date <= received_day + 1, false) AS dates_passed
    FROM typed WHERE received_at IS NOT NULL GROUP BY 1"""

STREAM_WATCHLIST_ALERTS = f"""{TYPED},
    offences AS (
        SELECT *, 'bad_date' AS reason FROM typed WHERE date IS NULL
        UNION ALL SELECT *, 'no_population' FROM typed WHERE population IS NULL
        UNION ALL SELECT *, 'future_date' FROM typed WHERE date > '2024-10-29' AND n_signals > 0)
    SELECT list_id, m.location, reason, count(*) AS n_rows, min(received_at) AS first_received_at,
           max(received_at) AS last_received_at
    FROM members m JOIN offences ON raw_location = m.location GROUP BY ALL"""
