"""Build the comparison reports for all watchlists in a single run."""

import logging

from pyspark.sql import DataFrame

from epipanel.layout import GROWTH_VALUES, INCIDENCE_VALUES, METRIC_COLUMNS
from epipanel.operators.checks import Limits
from epipanel.operators.cleaning import clean_panel
from epipanel.operators.comparison import compare_locations_per_list
from epipanel.operators.metrics import add_metrics
from epipanel.operators.profiling import summarize_panel_per_list
from epipanel.operators.summary import SUMMARY_TYPES, get_latest_values
from epipanel.operators.verdicts import check_report_per_list
from epipanel.operators.watchlists import per_list
from epipanel.plans.logs import log_rows
from epipanel.session import cached
from epipanel.sources.tables import StageStore


def run_watchlist_reports(
    feed: DataFrame, watchlists: DataFrame, stages: StageStore, limits: Limits
) -> dict[str, DataFrame]:
    """Write the reports for all watchlists and return the saved tables by name.

    `panel`, `incidence` and `growth` include each location once, even if it is on several lists.
    `side_by_side`, `latest`, `checks` and `overview` have a `list_id` column. `unmatched_lists`
    contains the lists with no location in the panel. Unmatched lists and failed checks do not
    abort the run.
    """
    panel = stages.table("panel", lambda: clean_panel(feed, watchlists))
    with cached(add_metrics(panel).select(*METRIC_COLUMNS)) as metrics:

        def build_latest_per_list() -> DataFrame:
            return per_list(get_latest_values(metrics), watchlists).select(
                "list_id", *SUMMARY_TYPES
            )

        tables = stages.tables(
            {
                "incidence": lambda: metrics.drop(*GROWTH_VALUES),
                "growth": lambda: metrics.drop(*INCIDENCE_VALUES),
                "side_by_side": lambda: compare_locations_per_list(metrics, watchlists),
                "latest": build_latest_per_list,
                "checks": lambda: check_report_per_list(
                    feed, metrics, limits, watchlists
                ),
                "overview": lambda: summarize_panel_per_list(panel, watchlists),
            }
        )
    unmatched_ids = tables["overview"].filter("n_locations = 0").select("list_id")
    unmatched = stages.table("unmatched_lists", lambda: unmatched_ids)
    log_rows(unmatched, "List matches nothing", logging.WARNING)
    return {"panel": panel, **tables, "unmatched_lists": unmatched}
