"""Tests for the physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from rosterfeed import Sources
from rosterfeed.operators.joins import join_fanout, join_splittable
from rosterfeed.operators.placement import COLOCATED_ROWS_PER_TASK, TOGETHER
from rosterfeed.operators.timeline import Timeline, total
from rosterfeed.plans.enrolment import queries as enrolment
from rosterfeed.plans.history import queries as history
from rosterfeed.plans.quality import queries as quality
from rosterfeed.plans.quality.sources import VERSION_COLUMNS
from rosterfeed.plans.students import queries as students
from rosterfeed.plans.workforce import queries as workforce
from rosterfeed.plans.workforce.members import registered_college
from tests.support import to_multiset, get_final_plan, get_sample_data_path, settings

NUM_ROWS = 60_000

# Lower the thresholds so Spark plans small test tables the way it would plan large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 accounts for a third of the rows."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id) AS t",
        "xxhash64(id) AS v",
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_join_splittable_enables_skew_join_with_aggregate_on_join_key(skewed):
    min_df = skewed.groupBy("k").agg(F.min("v").alias("least"))

    def get_plan(joined_df):
        return get_final_plan(joined_df.filter("v > least").groupBy("k").count())

    assert "skew=true" not in get_plan(skewed.join(min_df, "k"))
    assert "skew=true" in get_plan(join_splittable(skewed, min_df, ["k"]))


def test_left_join_fanout_distributes_hot_key_matches_across_partitions(skewed):
    keys_df = skewed.select("k").distinct()
    assert get_max_partition_fraction(keys_df.join(skewed, "k", "left")) > 0.33
    assert get_max_partition_fraction(join_fanout(keys_df, skewed, ["k"], "left")) < 0.2


@pytest.mark.parametrize(
    "hot_time", ["t", "TIMESTAMP_NTZ '2025-01-01'"], ids=["spread", "at once"]
)
def test_sliced_timeline_distributes_hot_key_across_partitions(skewed, hot_time):
    df = skewed.withColumn("t", F.expr(f"if(k = 0, {hot_time}, t)"))
    unsliced_df, sliced_df = (
        Timeline(["k"], "t", ["v"], is_sliced)
        .through(df, n=total(F.lit(1)))
        .filter("n > 0")
        for is_sliced in (False, True)
    )
    assert get_max_partition_fraction(unsliced_df) > 0.33
    assert get_max_partition_fraction(sliced_df) < 0.2
    assert to_multiset(sliced_df) == to_multiset(unsliced_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_splittable_matches_standard_join_for_mixed_key_types(spark, how):
    int_df = spark.range(100).selectExpr("cast(id AS int) AS k", "id AS a")
    long_df = spark.range(50, 150).selectExpr("id AS k", "id AS b")
    for left_df, right_df in ((int_df, long_df), (long_df, int_df)):
        assert to_multiset(
            join_splittable(left_df, right_df, ["k"], how)
        ) == to_multiset(left_df.join(right_df, "k", how))


@pytest.mark.parametrize("query", [history.employment_spells, history.reporting_chains])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, odd_folder, hot_keys, query
):
    result_df = query(spark, odd_folder)
    expected = to_multiset(result_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(result_df) == expected


def test_version_conflicts_buffers_rows_once_per_task(spark, odd_folder):
    plan = get_final_plan(quality.source_version_conflicts(spark, odd_folder))
    assert "HashAggregate" not in plan
    assert plan.count("Sort [") == plan.count("Exchange ") == len(VERSION_COLUMNS)


def test_partition_count_scales_with_row_count(spark):
    row_count = 12 * COLOCATED_ROWS_PER_TASK
    distinct_df = TOGETHER.distinct(spark.range(row_count), ["id"], row_count)
    assert (
        get_max_partition_fraction(distinct_df) * row_count
        < 1.1 * COLOCATED_ROWS_PER_TASK
    )


def test_join_reuses_sort_from_deduplication(spark, skewed):
    plan = get_final_plan(
        TOGETHER.left_join_many(spark.range(1, 9).toDF("k"), skewed, ["k"])
    )
    assert "HashAggregate" not in plan
    assert plan.count("Sort [") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        sources = Sources.from_folder(spark, get_sample_data_path("sf0.001"))
        plan = get_final_plan(registered_college(sources, "202530"))
    assert "In(rsts_code, [AU,FL,RE,RW]), GreaterThanOrEqual(term_code,202530)" in plan
    assert "ReadSchema: struct<pidm:bigint,term_code:string,rsts_code:string>" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (workforce.jobs_in_effect, 1, 1),
        (workforce.workforce_contact_lookup, 2, 4),
        (students.latest_curriculum, 1, 1),
        (students.active_students, 1, 1),
        (students.latest_contacts, 2, 2),
        (students.mailing_address, 2, 2),
        (history.employment_spells, 1, 1),
        (history.primary_contract_overlaps, 1, 1),
        (enrolment.enrolment_census, 2, 4),
    ],
)
def test_query_has_no_redundant_scans_or_shuffles(spark, query, scans, shuffles):
    plan = get_final_plan(query(spark, get_sample_data_path("sf0.001")))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (scans, shuffles)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
