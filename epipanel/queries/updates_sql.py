"""Expected table contents after an incremental update, fully recomputed in DuckDB SQL."""

from epipanel.queries.inputs_sql import (
    METRIC_SELECT_LIST,
    METRICS,
    PANEL,
    day,
    build_metrics_sql,
    name,
    number,
)

APPEND_DAILY_METRICS = f"""{METRICS}
    SELECT {METRIC_SELECT_LIST}, if(date <= '2024-10-20', 1, 2) AS run_no FROM metrics"""

REVISED = f"""{PANEL},
    revisions AS (
        SELECT revision_id, issued_at, withdrawn IS TRUE AS withdrawn,
               {name("location")} AS location, {day("date")} AS date,
               {number("new_cases")} AS new_cases, {number("population")} AS population,
               coalesce({number("people_vaccinated")}, 0) AS people_vaccinated
        FROM report_revisions),
    winners AS (
        SELECT * FROM revisions
        WHERE location IS NOT NULL AND date IS NOT NULL AND issued_at IS NOT NULL
            AND (withdrawn OR new_cases + population IS NOT NULL)
        QUALIFY 1 = row_number() OVER (PARTITION BY location, date
                                       ORDER BY issued_at DESC, revision_id DESC)),
    revised AS (
        SELECT location, date, new_cases, population, people_vaccinated, revision_id
        FROM winners WHERE NOT withdrawn
        UNION ALL SELECT *, NULL FROM panel ANTI JOIN winners USING (location, date))"""

UPSERT_REVISIONS = f"{REVISED} SELECT * FROM revised"

REFRESH_METRICS = (
    f"{REVISED} SELECT {METRIC_SELECT_LIST} FROM ({build_metrics_sql('revised')})"
)
