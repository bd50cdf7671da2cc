"""The exact profiling queries in DuckDB SQL."""

from epipanel.layout import SIGNAL_COLUMNS
from epipanel.queries.inputs_sql import PANEL, TYPED

SORTED_SAMPLE = f"""{TYPED}
    SELECT (row_number() OVER (ORDER BY t.location, t.date NULLS LAST, src_order))::INT AS row_no,
           d.* REPLACE (t.location AS location, t.date AS date, t.population AS population,
                        t.new_cases AS new_cases, t.people_vaccinated AS people_vaccinated)
    FROM daily_reports d JOIN typed t USING (src_order)
    WHERE t.location IN (SELECT location FROM members) QUALIFY row_no <= 50"""

ENTITY_SAMPLE = f"""{TYPED}
    SELECT (row_number() OVER (ORDER BY min(src_order)))::INT AS row_no, location,
           min(src_order) AS first_src_order
    FROM typed WHERE location IS NOT NULL GROUP BY location QUALIFY row_no <= 20"""

PANEL_SUMMARY = f"""{PANEL}
    SELECT list_id, count(date) AS n_rows, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT location) AS n_locations,
           coalesce(string_agg(DISTINCT location, '|' ORDER BY location), '') AS locations
    FROM lists LEFT JOIN (FROM members JOIN panel USING (location)) USING (list_id) GROUP BY 1"""


def _completeness_sql(column: str, numeric_expr: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, count(*) AS n_rows, n_rows - count(d.{column}) AS n_null,
               n_rows - count(t.{column}) AS n_missing,
               n_missing / nullif(n_rows, 0) * 100 AS missing_pct,
               min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
        FROM daily_reports d JOIN typed t USING (src_order)"""


COLUMN_COMPLETENESS = TYPED + " UNION ALL ".join(
    [_completeness_sql(column, "NULL::DOUBLE") for column in ("location", "date")]
    + [
        _completeness_sql(column, f"t.{column}")
        for column in ("population", *SIGNAL_COLUMNS)
    ]
)

LOCATION_COVERAGE = f"""{TYPED}
    SELECT location, row_number() OVER (ORDER BY location) AS row_no, count(*) AS n_rows,
           count(DISTINCT date) AS n_dates, min(date) AS first_date, max(date) AS last_date,
           min(new_cases) AS min_new_cases, max(new_cases) AS max_new_cases,
           (n_rows - count(new_cases)) / n_rows * 100 AS missing_new_cases_pct,
           (n_rows - count(people_vaccinated)) / n_rows * 100 AS missing_people_vaccinated_pct
    FROM typed WHERE location IS NOT NULL GROUP BY location"""
