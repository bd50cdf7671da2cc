"""Default parameters and input loaders shared by the queries."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epipanel.functions.parsing import parse_date
from epipanel.layout import REQUIRED_COLUMNS
from epipanel.operators.checks import Limits
from epipanel.operators.cleaning import Locations, clean_panel
from epipanel.operators.columns import harmonize
from epipanel.operators.metrics import add_metrics
from epipanel.plans.logs import logger
from epipanel.sources.catalog import load
from epipanel.sources.folders import new_work_folder
from epipanel.sources.tables import StageStore

TODAY = dt.date(2024, 10, 28)
LIMITS = Limits(today=TODAY)
COMPARED_LOCATIONS = ("Brovanda", "Keltuvia")
AGENCY_DATE_FORMAT = "dd/MM/yyyy"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw main feed."""
    return load(spark, data_dir, "daily_reports")


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the watchlists of locations to compare."""
    return load(spark, data_dir, "watchlists")


def load_landed_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the file metadata and raw lines for all copies of the CSV feeds."""
    return load(spark, data_dir, "feed_files"), load(spark, data_dir, "feed_lines")


def panel(spark: SparkSession, data_dir: str, locations: Locations = None) -> DataFrame:
    """Load and clean the main feed."""
    return clean_panel(feed(spark, data_dir), locations)


def load_agency_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the agency feed, harmonize its column names and clean it."""
    agency_feed = harmonize(
        load(spark, data_dir, "agency_reports"), required=REQUIRED_COLUMNS
    )
    return clean_panel(
        agency_feed, read_date=partial(parse_date, date_format=AGENCY_DATE_FORMAT)
    )


def metrics(
    spark: SparkSession, data_dir: str, locations: Locations = None
) -> DataFrame:
    """Return the main panel with incidence and growth metrics."""
    return add_metrics(panel(spark, data_dir, locations))


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Log and return a query's output folder, defaulting to a new work folder."""
    output_dir = output or new_work_folder(spark, label)
    logger.info("Writing %s to %s", label, output_dir)
    return output_dir


def stages(spark: SparkSession, output: str | None, label: str) -> StageStore:
    """Create a `StageStore` for a new run in the folder returned by `resolve_output_folder`."""
    return StageStore(spark, resolve_output_folder(spark, output, label))
