"""Revisions (updates, inserts and withdrawals) issued after a feed was extracted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, max_by, struct, when

from epipanel.functions.parsing import parse_date, parse_name, parse_number
from epipanel.layout import DAY_KEY, PANEL_COLUMNS, PANEL_FIGURES
from epipanel.operators.cleaning import coerce_types
from epipanel.operators.screening import split_by_keys
from epipanel.sources.tables import materialize

# The latest `issued_at` takes precedence, then the highest `revision_id`. Unrevised rows have
# nulls in both columns, so they rank lowest.
PRECEDENCE = "struct(issued_at, revision_id)"


def validate_revisions(revisions: DataFrame) -> DataFrame:
    """Add a `reason` column with each revision's first failed check, or null if it is valid."""
    requires_values = expr("withdrawn IS NOT TRUE")
    reason = (
        when(parse_name("location").isNull(), "no_location")
        .when(parse_date("date").isNull(), "bad_date")
        .when(isnull("issued_at"), "no_issued_at")
        .when(requires_values & parse_number("new_cases").isNull(), "no_cases")
        .when(requires_values & parse_number("population").isNull(), "no_population")
    )
    return revisions.withColumn("reason", reason)


def get_rejected_revisions(revisions: DataFrame) -> DataFrame:
    """Return the invalid revisions, unparsed and deduplicated, with their rejection `reason`."""
    return validate_revisions(revisions).filter("reason IS NOT NULL").distinct()


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the highest-precedence valid revision for each location and date, parsed.

    A revision replaces the whole row: a missing vaccination count becomes 0, not the old value.
    """
    valid_revisions = coerce_types(
        validate_revisions(revisions).filter("reason IS NULL")
    )
    values = struct(*PANEL_FIGURES, "revision_id", "issued_at", "withdrawn")
    return (
        valid_revisions.fillna({"people_vaccinated": 0.0, "withdrawn": False})
        .groupBy(*DAY_KEY)
        .agg(max_by(values, expr(PRECEDENCE)).alias("winner"))
        .select(*DAY_KEY, "winner.*")
    )


def apply_revisions_to_panel(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert or delete panel rows using their latest revisions. Few unrevised rows are shuffled."""
    latest_revisions = materialize(winning_revisions(revisions), "winning-revisions")
    candidates, unmatched = split_by_keys(panel, latest_revisions, DAY_KEY)
    unchanged = candidates.join(
        latest_revisions, list(DAY_KEY), "left_anti"
    ).unionByName(unmatched)
    return unchanged.unionByName(
        latest_revisions.filter("NOT withdrawn").select(*PANEL_COLUMNS)
    )
