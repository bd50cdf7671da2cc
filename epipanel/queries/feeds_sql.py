"""DuckDB reference SQL for the ingestion queries."""

from epipanel.functions.csv_text import MISSING_TOKENS
from epipanel.layout import (
    ALIASES,
    PANEL_FIGURES,
    REQUIRED_COLUMNS,
    SIGNAL_COLUMNS,
    STANDARD_COLUMNS,
)
from epipanel.queries.inputs_sql import (
    day,
    build_latest_sql,
    full_match_sql,
    build_metrics_sql,
    name,
    number,
    build_panel_sql,
    strip_sql,
)

_QUOTED_FIELD_PATTERN = '"((?:[^"]|"")*)"([^",][^,]*)?'
_FIELD_PATTERN = f'({_QUOTED_FIELD_PATTERN}|[^",][^,]*|),'
_ALIAS_ROWS = ", ".join(
    f"({target_no}, '{target}', {rank}, '{alias}')"
    for target_no, (target, aliases) in enumerate(ALIASES.items())
    for rank, alias in enumerate((target, *aliases))
)
_USED_COLUMNS = tuple(dict.fromkeys((*STANDARD_COLUMNS, *SIGNAL_COLUMNS)))


def _split_line_sql(line: str) -> str:
    quoted_text, suffix = (
        f"regexp_extract(f, '^{_QUOTED_FIELD_PATTERN}$', {group})" for group in (1, 2)
    )
    return f"""
        if(regexp_full_match({line} || ',', '({_FIELD_PATTERN})*'),
           [if(f LIKE '"%', replace({quoted_text}, '""', '"') || {suffix}, f)
            for f in regexp_extract_all({line} || ',', '{_FIELD_PATTERN}', 1)],
           NULL)"""


# Opens a WITH clause whose CTEs parse the raw file text into each feed's `ingested` rows.
FILES = f"""
    WITH aliases(target_no, target, rank, alias) AS (VALUES {_ALIAS_ROWS}),
    headers AS (SELECT *, {_split_line_sql("header_line")} AS names FROM feed_files),
    header_fields AS (
        SELECT file_id, generate_subscripts(names, 1)::INT AS column_no,
               unnest(names) AS source_name
        FROM headers),
    normalized AS (
        SELECT *, replace(lower({strip_sql("source_name")}), ' ', '_') AS normal FROM header_fields),
    colliding AS (SELECT file_id FROM normalized GROUP BY file_id, normal HAVING count(*) > 1),
    named AS (
        SELECT file_id, column_no, source_name,
               if(rank = min(rank) OVER (PARTITION BY file_id, target), target, normal)
                   AS column_name
        FROM normalized LEFT JOIN aliases ON normal = alias),
    split AS (SELECT *, {_split_line_sql("line_text")} AS parts FROM feed_lines WHERE line_text != ''),
    lines AS (
        SELECT split.*, names IS NOT NULL AS has_header,
               CASE WHEN parts IS NULL THEN 'unclosed_quote'
                    WHEN len(parts) > len(names) THEN 'too_many_fields' END AS reason
        FROM split LEFT JOIN headers USING (file_id)),
    fields AS (
        SELECT file_id, line_no, column_no, source_name, column_name,
               if(parts[column_no] IN {MISSING_TOKENS}, NULL, parts[column_no]) AS field_value
        FROM lines JOIN named USING (file_id) WHERE reason IS NULL),
    records AS (
        PIVOT fields ON column_name IN {_USED_COLUMNS} USING max(field_value)
        GROUP BY file_id, line_no),
    judged AS (
        SELECT file_id, feed_name, preference, CASE
            WHEN header_line IS NULL THEN 'absent'
            WHEN strlen(header_line) + 1 + (SELECT coalesce(sum(strlen(line_text) + 1), 0)
                FROM feed_lines l WHERE l.file_id = h.file_id) <= 1024 THEN 'too_small'
            WHEN file_id IN (FROM colliding) THEN 'colliding'
            WHEN names IS NULL OR file_id IN (SELECT file_id FROM lines WHERE reason IS NOT NULL)
                THEN 'malformed'
            ELSE 'chosen' END AS verdict
        FROM headers h),
    copies AS (
        SELECT file_id, feed_name,
               if(bool_or(verdict = 'chosen') OVER earlier, 'not_tried', verdict) AS status
        FROM judged
        WINDOW earlier AS (PARTITION BY feed_name ORDER BY preference, file_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    chosen AS (SELECT feed_name, file_id FROM copies WHERE status = 'chosen'),
    ingested AS (SELECT * FROM chosen JOIN records USING (file_id)),
    typed AS (
        SELECT feed_name, line_no AS src_order, location AS raw_location,
               {name("location")} AS location, {day("date")} AS date,
               {", ".join(f"{number(c)} AS {c}" for c in ("population", *SIGNAL_COLUMNS))}
        FROM ingested)"""

CSV_SCAN = f"""{FILES}
    SELECT file_id, line_no, column_no, source_name AS column_name, field_value FROM fields"""

MALFORMED_LINES = f"""{FILES}
    SELECT file_id, line_no, reason, line_text FROM lines WHERE has_header AND reason IS NOT NULL"""

DESCRIBE_SCHEMA = f"""{FILES}
    SELECT file_id, column_no, source_name AS column_name,
           CASE count(*)
               WHEN count(*) FILTER ({full_match_sql("field_value", "[+-]?[0-9]{1,18}")}) THEN 'bigint'
               WHEN count(*) FILTER (field_value IS NULL) + count({number("field_value")})
                   THEN 'double'
               ELSE 'string' END AS inferred_type,
           count(field_value) AS n_values, count(*) - n_values AS n_missing
    FROM fields GROUP BY 1, 2, 3"""

HARMONIZE_HEADERS = f"""{FILES},
    good AS (SELECT * FROM named ANTI JOIN colliding USING (file_id)),
    lacking AS (
        SELECT file_id, max(column_no) AS width, list(column_name) AS present FROM good GROUP BY 1),
    appended AS (
        SELECT *, [c for c in {list(STANDARD_COLUMNS)} if NOT list_contains(present, c)] AS names
        FROM lacking)
    SELECT * FROM good
    UNION ALL
    SELECT file_id, (width + generate_subscripts(names, 1))::INT, NULL, unnest(names)
    FROM appended"""

HARMONIZE_AGENCY_FEED = """
    SELECT src_order, country, entity AS location, fecha AS date, nuevos_casos AS new_cases,
           poblacion AS population, total_vaccinations, people_fully_vaccinated AS people_vaccinated
    FROM agency_reports"""

REQUIRE_COLUMNS = f"""{FILES},
    supplied AS (
        SELECT file_id, feed_name, list(coalesce(column_name, '')) AS present
        FROM feed_files LEFT JOIN named USING (file_id) GROUP BY ALL)
    SELECT file_id, feed_name,
           array_to_string([c for c in {list(REQUIRED_COLUMNS)} if NOT list_contains(present, c)],
                           ',') AS missing_columns,
           missing_columns = '' AS complete
    FROM supplied"""

SOURCE_FALLBACK = f"{FILES} SELECT * FROM copies"

INGEST_FEEDS = f"""{FILES}
    SELECT feed_name, file_id, line_no, {", ".join(STANDARD_COLUMNS)} FROM ingested"""

CHECK_FEED_FILES = f"""{FILES},
    listed AS (
        SELECT *, coalesce({", ".join(SIGNAL_COLUMNS)}) IS NOT NULL AS has_signal
        FROM typed WHERE raw_location IN (SELECT location FROM watchlists))
    SELECT feed_name, count(src_order) AS n_rows, n_rows - count(date) AS n_missing_date,
           n_rows - count(population) AS n_missing_population,
           n_missing_date = 0 AND n_missing_population * 10 <= n_rows AS keys_passed,
           count(*) FILTER (has_signal) AS n_signal_rows, max(date) FILTER (has_signal) AS max_date,
           n_signal_rows = 0 OR coalesce(max_date <= '2024-10-29', false) AS dates_passed
    FROM chosen LEFT JOIN listed USING (feed_name) GROUP BY feed_name"""

FEED_FILE_REPORTS = f"""{FILES},
    panel AS ({build_panel_sql("typed", "feed_name,")}),
    metrics AS ({build_metrics_sql("panel", "feed_name,")})
    {build_latest_sql("metrics", "feed_name,")}"""

STALE_COPY_CHANGES = f"""{FILES},
    newest AS (
        SELECT judged.feed_name, file_id FROM judged JOIN feed_files USING (file_id)
        WHERE verdict = 'chosen'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY judged.feed_name
            ORDER BY fetched_at DESC NULLS LAST, judged.preference, file_id)),
    newest_typed AS (
        SELECT feed_name, line_no AS src_order, {name("location")} AS location,
               {day("date")} AS date, {", ".join(f"{number(c)} AS {c}" for c in PANEL_FIGURES)}
        FROM newest JOIN records USING (file_id))
    SELECT feed_name, location, date,
           CASE WHEN o.population IS NULL THEN 'added' WHEN n.population IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           o.new_cases AS old_cases, n.new_cases, o.population AS old_population,
           n.population AS new_population, o.people_vaccinated AS old_people_vaccinated,
           n.people_vaccinated AS new_people_vaccinated
    FROM ({build_panel_sql("typed", "feed_name,")}) o
    FULL JOIN ({build_panel_sql("newest_typed", "feed_name,")}) n USING (feed_name, location, date)
    WHERE {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in PANEL_FIGURES)}"""
