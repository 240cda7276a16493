import pytest
from pyspark.sql import functions as F

from rosterfeed import Sources
from rosterfeed.errors import StepError
from rosterfeed.functions.text import empty_as_null
from rosterfeed.operators.placement import HOT_KEY_SETTING
from rosterfeed.plans.history.spells import employment_spells
from rosterfeed.plans.history.sql import EMPLOYMENT_SPELLS
from rosterfeed.plans.quality.snapshot import (
    latest_snapshot,
    load_snapshot,
    store_bucketed,
)
from rosterfeed.sources.schemas import FEED_TABLES
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_final_plan,
    get_sample_data_path,
    settings,
)


def test_snapshot_survives_failed_load_and_reloads_unchanged(
    spark, odd_folder, tmp_path
):
    sources = Sources.from_folder(spark, odd_folder)
    snapshot_path = str(tmp_path)
    initial_counts = to_multiset(
        load_snapshot(sources, snapshot_path),
        "table_name",
        "rows_written",
        "null_values",
    )

    failing_df = sources.raw("jobs").withColumn(
        "posn", F.raise_error("stop").cast("string")
    )
    with pytest.raises(StepError, match="load source snapshot"):
        load_snapshot(sources.with_tables(jobs=failing_df), snapshot_path)

    reload_counts = load_snapshot(
        latest_snapshot(spark, snapshot_path), snapshot_path
    ).collect()
    assert (
        to_multiset(
            (row.table_name, row.rows_written, row.null_values) for row in reload_counts
        )
        == initial_counts
    )
    assert all(
        row.empty_strings == 0 and row.rows_read == row.rows_written
        for row in reload_counts
    )


@pytest.fixture
def few_rows(make_sources):
    """Return minimal sources and their expected load counts.

    All tables are empty except curricula, which contains duplicates, blank strings and nulls.
    """
    rows = [
        (1, "A"),
        (1, "A"),
        (1, ""),
        (1, ""),
        (1, None),
        (1, " "),
        (None, None),
        (None, ""),
    ]
    sources = make_sources(
        curricula=[{"pidm": pidm, "program_code": code} for pidm, code in rows]
    )
    counts_by_table = dict.fromkeys(FEED_TABLES, (0, 0, 0, 0)) | {
        "curricula": (8, 3, 4, 15)
    }
    return sources, to_multiset(
        (table, *counts) for table, counts in counts_by_table.items()
    )


def test_load_counts_require_no_extra_scan(few_rows, tmp_path):
    sources, expected = few_rows
    counts_df = load_snapshot(sources, str(tmp_path))
    assert to_multiset(counts_df) == expected
    assert "FileScan" not in get_final_plan(counts_df)


def test_recomputed_rows_are_not_double_counted(few_rows, tmp_path, monkeypatch):
    def empty_as_null_with_rescan(df):
        """Use range partition sampling to run the scan tasks twice, simulating executor loss."""
        return empty_as_null(df).repartitionByRange(2, df.columns[0])

    monkeypatch.setattr(
        "rosterfeed.plans.quality.snapshot.empty_as_null", empty_as_null_with_rescan
    )
    sources, expected = few_rows
    assert to_multiset(load_snapshot(sources, str(tmp_path))) == expected


def test_load_snapshot_handles_source_optimized_to_empty_relation(few_rows, tmp_path):
    sources, expected = few_rows
    sources_with_empty_jobs = sources.with_tables(jobs=sources.raw("jobs").limit(0))
    assert (
        to_multiset(load_snapshot(sources_with_empty_jobs, str(tmp_path))) == expected
    )


def test_bucketing_avoids_shuffle_and_skips_skewed_tables(spark):
    data_path = get_sample_data_path("sf0.01")
    spark.sql("CREATE DATABASE bucketed")
    # Only the seat reservation account in the registrations table reaches this hot key threshold.
    with settings(spark, {HOT_KEY_SETTING: 1000}):
        sources = store_bucketed(Sources.from_folder(spark, data_path), "bucketed")
    assert "Exchange" not in get_final_plan(employment_spells(sources))
    assert "Exchange" in get_final_plan(
        sources.raw("registrations").groupBy("pidm").count()
    )
    assert_matches_sql(employment_spells(sources), data_path, EMPLOYMENT_SPELLS)
