"""The metric queries in DuckDB SQL."""

from epipanel.queries.inputs_sql import (
    METRICS,
    PANEL,
    TYPED,
    build_metrics_sql,
    build_panel_sql,
    round3_sql,
    snap_to_zero_sql,
)

INCIDENCE_7D = (
    f"{METRICS} SELECT location, date, incidence_daily, incidence_7d FROM metrics"
)

GROWTH_7D = (
    f"{METRICS} SELECT location, date, cases_7d, cases_7d_prev, growth_7d FROM metrics"
)

METRICS_FULL_WINDOW = f"""{METRICS},
    strict AS (
        SELECT location, date, new_cases, population, people_vaccinated, incidence_daily,
               if(count(incidence_daily) OVER week = 7, incidence_7d, NULL) AS incidence_7d,
               if(count(*) OVER week = 7, cases_7d, NULL) AS cases_7d
        FROM metrics WINDOW week AS (PARTITION BY location ORDER BY date ROWS 6 PRECEDING))
    SELECT *, lag(cases_7d, 7) OVER (PARTITION BY location ORDER BY date) AS cases_7d_prev,
           cases_7d / nullif(cases_7d_prev, 0) AS growth_7d
    FROM strict"""

DEATH_METRICS_7D = f"""{TYPED}, panel AS ({build_panel_sql("typed", measure="new_deaths")})
    SELECT location, date, incidence_daily AS mortality_daily, incidence_7d AS mortality_7d,
           cases_7d AS deaths_7d, cases_7d_prev AS deaths_7d_prev, growth_7d AS death_growth_7d
    FROM ({build_metrics_sql("panel", measure="new_deaths")})"""

CALENDAR_WINDOW_METRICS = f"""{METRICS},
    spans AS (
        SELECT p.location, p.date, p.date - e.date < 7 AS is_recent, e.new_cases, e.incidence_daily
        FROM panel p
        JOIN metrics e ON p.location = e.location AND p.date - e.date BETWEEN 0 AND 13)
    SELECT location, date, (count(*) FILTER (is_recent))::INT AS days_reported,
           {snap_to_zero_sql("avg(incidence_daily) FILTER (is_recent)")} AS incidence_7d,
           sum(new_cases) FILTER (is_recent) AS cases_7d,
           sum(new_cases) FILTER (NOT is_recent) AS cases_7d_prev,
           if(cases_7d_prev > 0, cases_7d / cases_7d_prev, NULL) AS growth_7d
    FROM spans GROUP BY location, date"""

WEEKLY_TOTALS = f"""{PANEL},
    weeks AS (
        SELECT location, date_trunc('week', date)::DATE AS week_start,
               count(*)::INT AS days_reported, sum(new_cases) AS cases,
               arg_max(population, date) AS population
        FROM panel GROUP BY ALL)
    SELECT w.location, w.week_start, w.days_reported, w.cases,
           w.cases / nullif(w.population, 0) * 100000 AS cases_per_100k,
           sum(w.cases) OVER (PARTITION BY w.location ORDER BY w.week_start) AS cumulative_cases,
           if(b.cases > 0, w.cases / b.cases, NULL) AS growth
    FROM weeks w LEFT JOIN weeks b ON w.location = b.location AND w.week_start = b.week_start + 7"""

REPORTING_GAPS = f"""{PANEL}
    SELECT location, date + 1 AS gap_start,
           lead(date) OVER (PARTITION BY location ORDER BY date) - 1 AS gap_end,
           (gap_end - gap_start + 1)::INT AS missing_days
    FROM panel QUALIFY missing_days > 0"""

GROWTH_EPISODES = f"""{METRICS},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS age FROM metrics),
    runs AS (
        SELECT *, age - row_number() OVER (PARTITION BY location ORDER BY date DESC) AS run
        FROM numbered WHERE growth_7d > 1)
    SELECT location, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows,
           max(cases_7d) AS peak_cases_7d, first(date ORDER BY cases_7d DESC, date) AS peak_date,
           min(age) = 1 AS ongoing
    FROM runs GROUP BY location, run HAVING n_rows >= 7"""

GROWTH_RATE_FIT = f"""{METRICS}
    SELECT location, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS n_points,
           {snap_to_zero_sql("regr_slope(ln(cases_7d), day(date))")} AS daily_rate,
           exp(7 * daily_rate) AS weekly_factor,
           if(daily_rate > 0, ln(2) / daily_rate, NULL) AS doubling_days
    FROM metrics WHERE cases_7d > 0 GROUP BY 1, 2 HAVING n_points >= 7"""

REPRODUCTION_NUMBER = f"""{PANEL},
    gamma AS (
        SELECT k::INT AS k, pow(k, pow(4.8 / 2.3, 2) - 1) * exp(-k * 4.8 / pow(2.3, 2)) AS density
        FROM range(1, 15) days(k)),
    weights AS (SELECT k, density / sum(density) OVER () AS weight FROM gamma),
    effects AS (
        SELECT location, date + k AS date, weight, greatest(new_cases, 0) AS earlier
        FROM (SELECT *, unnest(range(1, 15))::INT AS k FROM panel) JOIN weights USING (k)),
    days AS (
        SELECT location, date, greatest(new_cases, 0) AS own,
               sum(weight * earlier) / sum(weight) AS pressure
        FROM panel JOIN effects USING (location, date) GROUP BY ALL HAVING sum(weight) >= 0.75)
    SELECT location, date, sum(own) OVER week AS cases,
           if(cases >= 12 AND sum(pressure) OVER week > 0,
              (cases + 1) / (sum(pressure) OVER week + 0.2), NULL) AS r_mean,
           r_mean / sqrt(cases + 1) AS r_sd
    FROM panel LEFT JOIN days USING (location, date)
    WINDOW week AS (PARTITION BY location ORDER BY date RANGE 6 PRECEDING)"""

CASE_FATALITY = f"""{TYPED},
    spans AS (
        SELECT p.location, p.date, if(p.date - e.date < 28, e.new_deaths, NULL) AS deaths,
               if(p.date - e.date >= 14, e.new_cases, NULL) AS cases
        FROM firsts p JOIN firsts e ON p.location = e.location AND p.date - e.date BETWEEN 0 AND 41)
    SELECT location, date, if(count(deaths) >= 14, avg(deaths), NULL) AS daily_deaths,
           if(count(cases) >= 14, avg(cases), NULL) AS daily_cases_before,
           if(daily_cases_before > 1e-9, daily_deaths / daily_cases_before * 100, NULL)
               AS fatality_pct
    FROM spans GROUP BY location, date"""

VACCINATION_COVERAGE = f"""{PANEL},
    counts AS (
        SELECT location, date, people_vaccinated FROM firsts SEMI JOIN panel USING (location, date)
        WHERE people_vaccinated IS NOT NULL)
    SELECT p.location, p.date, c.people_vaccinated, c.date AS reported_on,
           if(p.population > 0, c.people_vaccinated / p.population * 100, NULL) AS coverage_pct
    FROM panel p ASOF LEFT JOIN counts c ON p.location = c.location AND p.date >= c.date"""

# The adjusted running total is the minimum of the zero-floored running total over the current
# and all following rows.
ABSORB_NEGATIVE_COUNTS = f"""{PANEL},
    totals AS (
        SELECT *, sum(new_cases) OVER (PARTITION BY location ORDER BY date) AS total FROM panel),
    floored AS (
        SELECT *, total - least(0, min(total) OVER (PARTITION BY location ORDER BY date)) AS held
        FROM totals),
    repaired AS (
        SELECT *, min(held) OVER (PARTITION BY location ORDER BY date DESC) AS kept FROM floored)
    SELECT location, date, new_cases,
           kept - lag(kept, 1, 0) OVER (PARTITION BY location ORDER BY date) AS adjusted_cases
    FROM repaired"""

CONTINENT_INCIDENCE = f"""{PANEL},
    homes AS (
        SELECT location, continent FROM typed WHERE continent IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, continent) = 1),
    sums AS (
        SELECT coalesce(continent, '(none)') AS location, date, count(*) AS n_locations,
               sum(new_cases) AS new_cases, sum(population) AS population
        FROM panel LEFT JOIN homes USING (location) WHERE population > 0 GROUP BY 1, 2)
    SELECT location AS continent, date, n_locations, new_cases, population, incidence_daily,
           incidence_7d
    FROM ({build_metrics_sql("sums")})"""

DAILY_HOTSPOTS = f"""{METRICS},
    shown AS (SELECT date, location, {round3_sql("incidence_7d")} AS value, growth_7d FROM metrics)
    SELECT date, (row_number() OVER (PARTITION BY date ORDER BY value DESC, location))::INT
               AS rank_no,
           location, value AS incidence_7d, growth_7d
    FROM shown WHERE value IS NOT NULL QUALIFY rank_no <= 10"""
