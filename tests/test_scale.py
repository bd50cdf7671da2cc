"""Scalability tests for query plans, skew handling and shared intermediate storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from epipanel.layout import PANEL_FIGURES
from epipanel.operators import audit, skew
from epipanel.operators.cleaning import clean_panel
from epipanel.operators.revisions import apply_revisions_to_panel
from epipanel.plans.exports import export_report
from epipanel.plans.report import Report, ReportSettings, read_report, get_run_folder
from epipanel.queries import cleaning, comparisons, feeds, inputs, metrics
from epipanel.sources import folders
from epipanel.sources.csv_files import read_csv, write_csv
from epipanel.sources.numbering import with_row_numbers
from epipanel.sources.tables import StageStore, materialize, read_table
from tests.support import (
    assert_rows_equal,
    make_large_panel,
    get_physical_plan,
    rows_of,
    session_setting,
    shuffled_rows,
)


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (cleaning.coerce_types, 0),
        (cleaning.filter_any_signal, 0),
        (cleaning.clean_listed_locations, 1),
        (cleaning.spread_weekly_reports, 2),
        (metrics.metrics_full_window, 2),
        (metrics.weekly_totals, 2),
        (metrics.growth_episodes, 2),
        (metrics.wave_segments, 2),
        (metrics.reproduction_number, 2),
        (comparisons.summary_as_known, 2),
    ],
)
def test_query_plan_has_expected_shuffles_and_no_expensive_operators(
    spark, sample_dir, query, n_shuffles
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [cleaning.filter_any_signal, feeds.check_feed_files, metrics.metrics_full_window],
)
def test_parsing_codegen_stays_within_jit_method_size_limit(spark, sample_dir, query):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        generated_code = get_physical_plan(query(spark, sample_dir), mode="codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= 8000
    )


def test_location_filter_and_partial_deduplication_run_before_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(cleaning.clean_listed_locations(spark, sample_dir))
    assert re.search(r"(?s)\bExchange .*HashAggregate.*partial_min_by.*LeftSemi", plan)


def test_metrics_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(inputs.metrics(spark, sample_dir).select("growth_7d"))
    scanned = re.search(r"FileScan parquet \[(.*?)]", plan)[1]
    assert (
        re.findall(r"(\w+)#", scanned)
        == "src_order location date population new_cases".split()
    )


def test_deduplication_handles_hot_key(spark):
    feed = spark.range(300_000).selectExpr(
        "id AS src_order",
        "if(id % 3 = 2, 'Hot', string(id)) AS location",
        "'2021-01-01' AS date",
        "string(id) AS new_cases",
        "'9' AS population",
    )
    assert rows_of(clean_panel(feed, ["Hot"]), "new_cases") == [(2,)]
    reasons = (
        audit.find_rejected_rows(feed).groupBy("reason", "first_src_order").count()
    )
    assert rows_of(reasons) == [("duplicate", 2, 99_999)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 7)) AS key"
    )
    right_df = spark.range(1000).selectExpr("id % 500 AS key", "id AS partner")
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = skew.salted_join(
            skewed_df, right_df, ["key"], salt_by="id", how=how
        )
        assert_rows_equal(joined_df, skewed_df.join(right_df, "key", how))
        partition_ids = (
            joined_df.withColumn("task", spark_partition_id())
            .where("key = 0")
            .select("task")
        )
        assert partition_ids.distinct().count() > 2


def test_salted_join_distributes_null_keys(spark):
    null_key_df = spark.range(100).selectExpr("id", "nullif(id, id) AS key")
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        right_df = spark.range(3).toDF("key")
        joined_df = skew.salted_join(
            null_key_df, right_df, ["key"], salt_by="id", how="left"
        )
        partition_ids = rows_of(joined_df.select(spark_partition_id()))
    assert len(partition_ids) == 100 and len(set(partition_ids)) > 2


def test_row_numbers_are_consecutive_across_files(spark):
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.files.maxRecordsPerFile", "70"),
    ):
        numbered_df = with_row_numbers(
            spark.range(1000).selectExpr("id * 7 % 1000 AS key"), "key"
        )
    assert rows_of(numbered_df) == [(key + 1, key) for key in range(1000)]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, sample_dir, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of a task")

    feed = inputs.feed(spark, sample_dir)
    flaky_feed = feed.mapInArrow(fail_first_attempt, feed.schema)
    write_csv(flaky_feed, str(tmp_path / "export"))
    exported_df = read_csv(spark, str(tmp_path / "export"), feed.schema)
    assert rows_of(exported_df, "src_order") == rows_of(feed, "src_order")
    report = Report(
        StageStore(spark, str(tmp_path)),
        lambda: clean_panel(flaky_feed),
        ReportSettings(),
    )
    assert_rows_equal(report.latest(), comparisons.latest_summary(spark, sample_dir))


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_dir = spark.conf.get(folders.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in file for file in materialize(spark.range(3), "trial").inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_when_unconfigured():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.SHARED_FOLDER_SETTING):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_unrelated_file_among_many_part_files_prevents_overwrite(spark, tmp_path):
    for part_number in range(1000):
        (tmp_path / f"part-{part_number}").touch()
    (tmp_path / "thesis.txt").touch()
    with pytest.raises(FileExistsError, match="thesis.txt"):
        folders.require_replaceable(spark, str(tmp_path))


def test_small_location_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(
        comparisons.compare_incidence(spark, sample_dir), "formatted"
    )
    assert re.search(r"PushedFilters: .*StringContains\(location,Brovanda\)", plan)


def test_can_broadcast_accounts_for_row_size(spark):
    assert skew.can_broadcast(spark.range(40))
    assert not skew.can_broadcast(spark.range(40).selectExpr("repeat('x', 1000000)"))


def test_daily_tables_and_csv_copies_share_one_shuffle(spark, tmp_path):
    panel = make_large_panel(spark)
    settings = ReportSettings(compared=["7"])
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        shuffled_rows(spark) as n_shuffled,
    ):
        Report(StageStore(spark, str(tmp_path)), lambda: panel, settings).write()
    assert 20_000 <= n_shuffled() < 25_000
    for name in ("panel", "incidence", "growth"):
        files = sorted((tmp_path / "csv" / name).glob("*.csv"))
        keys = [
            line.split(",")[:2]
            for file in files
            for line in file.read_text().split()[1:]
        ]
        assert len(files) > 1 and len(keys) == 20_000 and keys == sorted(keys)


def test_fallback_export_avoids_recomputation_and_duplicate_csv_copies(spark, tmp_path):
    target = str(tmp_path / "report")
    folders.write_text(
        spark, f"{get_run_folder(target, 'next')}/latest", "in the way of one table"
    )
    with shuffled_rows(spark) as n_shuffled:
        path = export_report(
            make_large_panel(spark), target, ReportSettings(compared=["7"]), "next"
        )
    assert n_shuffled() < 25_000
    assert (
        read_table(spark, f"{get_run_folder(target, 'next')}/panel").count() == 20_000
    )
    assert not list((tmp_path / "report").rglob("*.csv"))
    row_counts = [df.count() for df in read_report(spark, path).values()]
    assert path != target and row_counts == [20_000, 20_000, 20_000, 200, 193, 100]


def test_unrevised_rows_are_not_shuffled(spark):
    revisions = spark.range(50).selectExpr(
        "id AS revision_id",
        "string(id) AS location",
        "'2021-01-01' AS date",
        *(f"'0' AS {name}" for name in PANEL_FIGURES),
        "id < 10 AS withdrawn",
        "TIMESTAMP_NTZ'2022-01-01' AS issued_at",
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        shuffled_rows(spark) as n_shuffled,
    ):
        cases = rows_of(
            apply_revisions_to_panel(make_large_panel(spark), revisions), "new_cases"
        )
    assert len(cases) == 19_990 and cases.count((0,)) == 40
    assert n_shuffled() < 2_000
