"""Test the query plan properties that determine how the core jobs scale."""

import random
import re
import uuid

import pytest
from pyspark.sql.functions import spark_partition_id

from pawledger.animals.related import earlier_sightings
from pawledger.cleaning.clean import clean
from pawledger.feed.latest import LatestNotices
from pawledger.marts.definitions import REGION_HEATMAP, REGION_STATS, TIMELINE_STATS
from pawledger.marts.publishing import aggregate_all_marts
from pawledger.operators.joins import HOT_KEY_ROWS_SETTING
from pawledger.places.queries import place_topk
from pawledger.quality.values import profile_columns
from pawledger.sources.csv_folder import read_csv_folder
from pawledger.sources.csv_text import parse_csv_notices
from pawledger.sources.pages import page_records
from pawledger.sources.tables import read_repartitioned, read_table
from pawledger.storage.batches import BatchTable, newest_batch_wins
from pawledger.storage.workspace import materialize
from tests.building import csv_file, notice, table, update, values


@pytest.fixture
def plan(capsys, set_option):
    set_option("spark.sql.adaptive.enabled", False)
    set_option("spark.sql.maxMetadataStringLength", 10_000)
    set_option("spark.sql.debug.maxToStringFields", 1_000)

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def tasks_per_stage(spark, request):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def get_completed_task_counts() -> list[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return [stage.numCompletedTasks for stage in stages if stage]

    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_completed_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def cost(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    metric_names = (
        "inputRecords",
        "shuffleReadRecords",
        "shuffleWriteBytes",
        "peakExecutionMemory",
    )

    def collect_task_metrics(action) -> dict[str, int]:
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        action()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        stages = [
            status_store.lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]
        return {
            name: sum(getattr(stage, name)() for stage in stages)
            for name in metric_names
        }

    yield collect_task_metrics
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def cleaned(spark, small_data):
    return clean(read_table(spark, small_data, "notices"))


@pytest.mark.parametrize(
    ("mart", "needed"),
    [
        (REGION_STATS, {"orgnm", "processstate"}),
        (REGION_HEATMAP, {"orgnm", "happendt"}),
        (TIMELINE_STATS, {"processstate"}),
    ],
)
def test_mart_uses_single_scan_with_column_pruning(plan, cleaned, mart, needed):
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan(mart.build(cleaned)))
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "noticesdt",
        "noticeedt",
        *needed,
    }


def test_all_marts_share_one_scan_and_one_shuffle_of_partial_aggregates(plan, cleaned):
    plan_text = plan(aggregate_all_marts(cleaned))
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange"),
        plan_text.count("HashAggregate"),
    ) == (1, 1, 2)


def test_cleaning_parses_each_csv_record_once_and_shuffles_only_large_files(
    spark, plan, small_data
):
    notices_df = parse_csv_notices(read_table(spark, small_data, "csv_files"))
    plan_text = plan(clean(notices_df))
    assert plan_text.count("regexp_extract_all") == plan(notices_df).count(
        "regexp_extract_all"
    )
    _, shuffle_subplan = plan_text.split("Exchange")
    assert (
        "octet_length(csv_text" in shuffle_subplan
        and "NOT coalesce" not in shuffle_subplan
    )
    assert "Python" not in plan_text


def test_csv_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys, set_option
):
    set_option("spark.sql.adaptive.enabled", False)
    file = csv_file(1, [notice()])
    (tmp_path / "raw.csv").write_bytes(file["csv_text"].encode())
    for notices_df in (
        read_csv_folder(spark, str(tmp_path)),
        parse_csv_notices(table(spark, "csv_files", [file])),
    ):
        clean(notices_df).explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            < 8_000
        )


def test_each_page_is_parsed_once(spark, plan, small_data):
    records_df = page_records(read_table(spark, small_data, "api_pages"))
    plan_text = plan(records_df.filter("desertionno IS NOT NULL"))
    assert plan_text.count("StructField(response,") == 1 and plan_text.count(
        "from_json"
    ) == plan(records_df).count("from_json")


def test_csv_folder_is_scanned_once_without_sort_or_shuffle(spark, plan, tmp_path):
    (tmp_path / "raw.csv").write_bytes(csv_file(1, [notice()])["csv_text"].encode())
    plan_text = plan(clean(read_csv_folder(spark, str(tmp_path))))
    assert (
        plan_text.count("FileScan") == 1
        and "Sort" not in plan_text
        and "Exchange" not in plan_text
    )


def test_timeline_pushes_state_filter_down_to_parquet(plan, cleaned):
    materialized_df = materialize(cleaned, "cleaned")
    assert re.search(
        r"PushedFilters: [^\n]*StringContains\(processstate",
        plan(TIMELINE_STATS.build(materialized_df)),
    )


def test_place_topk_applies_partial_limit_before_shuffle(spark, plan, small_data):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(place_topk(spark, small_data))
    )


def test_table_with_enough_partitions_is_not_repartitioned(spark, plan, tmp_path):
    spark.range(100, numPartitions=spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/notices.parquet"
    )
    assert "Exchange" not in plan(read_repartitioned(spark, str(tmp_path), "notices"))


def test_single_row_group_table_is_repartitioned_across_all_cores(
    spark, set_option, small_data
):
    set_option("spark.sql.files.maxPartitionBytes", 1_000)
    cores = spark.sparkContext.defaultParallelism
    nonempty_partitions = (
        read_repartitioned(spark, small_data, "notices")
        .select(spark_partition_id())
        .distinct()
        .count()
    )
    assert nonempty_partitions == (cores if cores > 2 else 1)


def test_batch_table_read_reuses_exchange_and_splits_skewed_partition(
    spark, tmp_path, capsys, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 10_000)
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id, -1) AS key", "id AS amount"
    )
    batch_table = BatchTable(
        spark, str(tmp_path), "key bigint, amount bigint", ["key"], newest_batch_wins
    )
    batch_table.load(df)
    batch_table.add(0, df.filter("amount < 90"))
    merged_df = batch_table.read()
    merged_df.collect()
    merged_df.explain()
    final_plan, _ = capsys.readouterr().out.split("Initial Plan")
    assert (final_plan.count("skew=true"), final_plan.count("ReusedExchange")) == (2, 2)


def test_batch_table_rows_with_null_keys_bypass_join(spark, plan, tmp_path):
    df = spark.range(20).selectExpr("if(id < 9, id, NULL) AS key", "id AS amount")
    batch_table = BatchTable(
        spark, str(tmp_path), "key bigint, amount bigint", ["key"], newest_batch_wins
    )
    batch_table.load(df)
    batch_table.add(0, df.filter("amount < 3"))
    assert (
        "PushedFilters: [IsNull(key)]" in plan(batch_table.read())
        and batch_table.read().count() == 20
    )


def test_loaded_notices_are_read_and_joined_once(spark, tmp_path, set_option, cost):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    latest = LatestNotices(spark, str(tmp_path))
    latest.load(
        table(
            spark, "notices", [notice(str(i) if i % 5 else None) for i in range(1_000)]
        )
    )
    latest.apply(0, table(spark, "notice_updates", [update(1, "1", "2024-03-05")]))
    read_metrics = cost(lambda: latest.read().collect())
    # The batch is read twice, once for its key and once for its row. The 200 null-key rows are not shuffled.
    assert (read_metrics["inputRecords"], read_metrics["shuffleReadRecords"]) == (
        1_002,
        802,
    )


def test_loading_notices_requires_no_sort_or_shuffle(spark, tmp_path, cost):
    notices_df = table(spark, "notices", map(notice, ["a", None] * 100))
    original_conf = spark.conf.getAll
    load_metrics = cost(lambda: LatestNotices(spark, str(tmp_path)).load(notices_df))
    assert (load_metrics["peakExecutionMemory"], load_metrics["shuffleWriteBytes"]) == (
        0,
        0,
    )
    assert spark.conf.getAll == original_conf


def test_descriptions_are_shuffled_once_when_all_animals_have_repeat_sightings(
    spark, cost
):
    places = [random.Random(seed).randbytes(1_000).hex() for seed in range(500)]
    rows = [
        notice(day, happendt=day, happenplace=place)
        for day in ("20240301", "20240302")
        for place in places
    ]
    notices_df = materialize(table(spark, "notices", rows), "notices")
    single_shuffle_bytes = cost(
        lambda: notices_df.repartition("happenplace").collect()
    )["shuffleWriteBytes"]
    assert (
        cost(lambda: earlier_sightings(notices_df).collect())["shuffleWriteBytes"]
        < 1.5 * single_shuffle_bytes
    )


def test_duplicate_sightings_of_hot_key_are_not_shuffled(spark, set_option, cost):
    set_option(HOT_KEY_ROWS_SETTING, 100)
    notices_df = materialize(
        table(spark, "notices", [notice()] * 5_000).coalesce(2), "notices"
    )
    assert (
        cost(lambda: earlier_sightings(notices_df).collect())["shuffleReadRecords"]
        < 100
    )


def test_profiling_task_count_scales_with_row_count(
    spark, monkeypatch, set_option, tasks_per_stage
):
    monkeypatch.setattr("pawledger.quality.values._ROWS_PER_TASK", 10)
    set_option("spark.sql.files.maxRecordsPerFile", 10)
    set_option("spark.sql.shuffle.partitions", 2)
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    keys = [None, "", "7", *map(str, range(10 * num_tasks - 3))]
    profile_df = profile_columns(
        materialize(table(spark, "notices", map(notice, keys)).coalesce(1), "notices")
    )
    assert (
        "desertionno",
        len(keys),
        1,
        1,
        len(keys) - 2,
        len(keys[-1]),
        "7",
        2,
    ) in values(profile_df)
    # Three stages: the scan, the per-value aggregation and the per-column aggregation.
    assert tasks_per_stage().count(num_tasks) == 3
    assert spark.conf.getAll == original_conf
