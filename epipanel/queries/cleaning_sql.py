"""DuckDB reference SQL for the cleaning queries."""

from epipanel.queries.inputs_sql import (
    PANEL,
    TYPED,
    full_match_sql,
    name,
    number,
    build_panel_sql,
    strip_sql,
)

COERCE_TYPES = f"""{TYPED}
    SELECT src_order, location, date, population, new_cases, people_vaccinated FROM typed"""

DEDUP_KEEP_FIRST = f"""{TYPED}
    SELECT location, date, src_order, new_cases, population, people_vaccinated, n_reports
    FROM firsts"""

CLEAN_PANEL = f"{PANEL} SELECT * FROM panel"

CLEAN_LISTED_LOCATIONS = (
    f"{CLEAN_PANEL} WHERE location IN (SELECT location FROM members)"
)

FILTER_ANY_SIGNAL = f"""{TYPED}
    SELECT src_order, raw_location AS location, date, n_signals, date > '2024-10-29' AS is_future
    FROM typed WHERE n_signals > 0"""

REJECTED_ROWS = f"""{TYPED}
    SELECT t.src_order, t.raw_location, t.raw_date,
           CASE WHEN t.location IS NULL THEN 'no_location'
                WHEN t.date IS NULL THEN 'bad_date'
                WHEN t.src_order > f.src_order THEN 'duplicate'
                WHEN t.new_cases IS NULL THEN 'no_cases'
                WHEN t.population IS NULL THEN 'no_population' END AS reason,
           if(reason = 'duplicate', f.src_order, NULL) AS first_src_order
    FROM typed t LEFT JOIN firsts f USING (location, date) WHERE reason IS NOT NULL"""

DUPLICATE_CONFLICTS = f"""{TYPED}
    SELECT location, date, count(*) AS n_reports, count(DISTINCT k.new_cases) AS n_values,
           min(f.new_cases) AS first_cases, min(k.new_cases) AS min_cases,
           max(k.new_cases) AS max_cases,
           bool_or(f.new_cases + f.population IS NULL AND k.new_cases + k.population IS NOT NULL)
               AS day_lost
    FROM keyed k JOIN firsts f USING (location, date)
    GROUP BY location, date HAVING n_values >= 2 OR day_lost"""

CUMULATIVE_MISMATCHES = f"""{TYPED},
    figures AS (
        SELECT location, date, 'cases' AS measure, new_cases AS daily, total_cases AS total
        FROM firsts
        UNION ALL SELECT location, date, 'deaths', new_deaths, total_deaths FROM firsts)
    SELECT t.location, t.date, t.measure, t.daily AS daily_count, t.total - y.total AS total_change
    FROM figures t
    JOIN figures y ON t.location = y.location AND t.measure = y.measure AND t.date = y.date + 1
    WHERE abs(daily_count - total_change) > 1e-6"""

_NAMES = f"""{TYPED},
    names AS (
        SELECT location, count(*) AS n_rows FROM typed WHERE location IS NOT NULL GROUP BY 1)"""


def _normalize_name_sql(text: str) -> str:
    return f"upper(strip_accents(replace({text}, 'ß', 'ss')))"


LOCATION_NAME_VARIANTS = f"""{_NAMES}
    SELECT location, n_rows, first(location) OVER alike AS usual_spelling,
           first(n_rows) OVER alike AS usual_rows
    FROM names
    WINDOW alike AS (PARTITION BY {_normalize_name_sql("location")} ORDER BY n_rows DESC, location)
    QUALIFY location != usual_spelling"""

WATCHLIST_ENTRY_AUDIT = f"""{_NAMES},
    suggested AS (
        SELECT list_id, m.location, first(n.location ORDER BY n_rows DESC, n.location) AS suggestion
        FROM members m
        LEFT JOIN names n ON {_normalize_name_sql(name("m.location"))} = {_normalize_name_sql("n.location")}
        GROUP BY ALL)
    SELECT list_id, location,
           CASE WHEN suggestion = {name("location")} THEN 'padded'
                WHEN suggestion IS NOT NULL THEN 'other_spelling' ELSE 'unknown' END AS reason,
           suggestion
    FROM suggested WHERE location IS DISTINCT FROM suggestion"""

REPORTING_DELAYS = f"""{TYPED},
    delays AS (
        SELECT location, (min(received_at)::DATE - date)::INT AS delay FROM keyed
        WHERE new_cases IS NOT NULL AND received_at IS NOT NULL GROUP BY location, date)
    SELECT location, count(*) AS n_days, quantile_disc(delay, 0.5) AS median_delay,
           quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay,
           avg((delay > 2)::INT) * 100 AS late_pct
    FROM delays GROUP BY location"""

SPIKE_DAYS = f"""{PANEL}
    SELECT p.location, p.date, p.new_cases, max(n.new_cases) AS highest_nearby,
           p.new_cases < 50 AS is_small, count(*) < 14 AS is_sparse
    FROM panel p JOIN panel n ON p.location = n.location AND abs(p.date - n.date) BETWEEN 1 AND 14
    GROUP BY ALL HAVING p.new_cases > 0 AND p.new_cases > 5 * highest_nearby"""

SPREAD_WEEKLY_REPORTS = f"""{PANEL},
    lumps AS (
        SELECT p.location, p.date, p.new_cases / (count(*) + 1) AS share
        FROM panel p JOIN panel z ON p.location = z.location AND p.date - z.date BETWEEN 1 AND 6
        WHERE p.new_cases > 0
        GROUP BY p.location, p.date, p.new_cases HAVING bool_and(z.new_cases = 0)),
    positives AS (SELECT location, count(*) AS n FROM panel WHERE new_cases > 0 GROUP BY 1),
    weekly AS (
        SELECT * FROM lumps JOIN positives USING (location)
        QUALIFY count(*) OVER (PARTITION BY location, dayofweek(date)) >= greatest(4, 0.75 * n))
    SELECT p.location, p.date, new_cases, coalesce(share, new_cases) AS spread_cases
    FROM panel p
    LEFT JOIN weekly w ON p.location = w.location AND w.date BETWEEN p.date AND p.date + 6"""

_BOTH_PANELS = f"""{PANEL},
    agency_typed AS (
        SELECT src_order, {name("entity")} AS location,
               if({full_match_sql("fecha", "[0-9]{2}/[0-9]{2}/[0-9]{4}")},
                  try_strptime({strip_sql("fecha")}, '%d/%m/%Y')::DATE, NULL) AS date,
               {number("nuevos_casos")} AS new_cases, {number("poblacion")} AS population,
               {number("people_fully_vaccinated")} AS people_vaccinated
        FROM agency_reports),
    agency AS ({build_panel_sql("agency_typed")})"""

MERGE_AGENCY_FEED = f"""{_BOTH_PANELS}
    SELECT *, 'main' AS origin FROM panel
    UNION ALL SELECT *, 'agency' FROM agency ANTI JOIN panel USING (location, date)"""

RECONCILE_AGENCY_FEED = f"""{_BOTH_PANELS}
    SELECT location, count(*) FILTER (a.new_cases IS NULL) AS days_main_only,
           count(*) FILTER (m.new_cases IS NULL) AS days_agency_only,
           count(*) FILTER (m.new_cases = a.new_cases) AS days_equal,
           count(*) FILTER (m.new_cases != a.new_cases) AS days_different,
           coalesce(sum(abs(m.new_cases - a.new_cases)), 0) AS total_abs_difference
    FROM panel m FULL JOIN agency a USING (location, date) GROUP BY 1"""
