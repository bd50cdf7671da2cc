"""Expected results of the report and export queries, in DuckDB SQL."""

from epipanel.queries.comparisons_sql import pivot_sql
from epipanel.queries.inputs_sql import METRICS, PANEL

REPORT_RESUME = f"""{METRICS}
    SELECT location, date, new_cases, incidence_7d, cases_7d, growth_7d,
           max(date) OVER (PARTITION BY location) AS last_data_date
    FROM metrics"""

WATCHLIST_REPORTS = f"{METRICS} SELECT * FROM members JOIN latest USING (location)"

SORTED_PANEL_EXPORT = f"""{PANEL}
    SELECT row_number() OVER (ORDER BY location, date) AS row_no, * FROM panel"""


def _table_size_sql(table_name: str, n_columns: int, query: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, {n_columns} AS n_columns, count(*) AS n_rows,
               coalesce(sum({n_columns} - list_count(list_value(*COLUMNS(*)))), 0)::BIGINT
                   AS n_null_cells,
               count(*) AS csv_rows
        FROM (SELECT COLUMNS(*)::VARCHAR FROM ({query}))"""


# Expected result of report_export, excluding the output path.
REPORT_SIZES = METRICS + " UNION ALL ".join(
    [
        _table_size_sql("panel", 5, "FROM panel"),
        _table_size_sql(
            "incidence",
            4,
            "SELECT location, date, incidence_daily, incidence_7d FROM metrics",
        ),
        _table_size_sql(
            "growth",
            5,
            "SELECT location, date, COLUMNS('cases_7d|growth_7d') FROM metrics",
        ),
        _table_size_sql("incidence_wide", 3, pivot_sql("incidence_7d")),
        _table_size_sql("growth_wide", 3, pivot_sql("growth_7d")),
        _table_size_sql("latest", 8, "FROM latest"),
    ]
)
