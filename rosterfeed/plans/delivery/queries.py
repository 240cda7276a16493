"""Predefined queries on both feeds. They read a source directory and write to scratch space."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfeed.operators.joins import union_all
from rosterfeed.plans.defaults import AS_OF, TERM
from rosterfeed.plans.delivery import reviews
from rosterfeed.plans.delivery.run import deliver_feeds
from rosterfeed.plans.delivery.settings import EXAMPLE_SETTINGS, FeedSettings
from rosterfeed.plans.students.feed import (
    format_feed_fields,
    feed_layout,
    read_student_feed,
)
from rosterfeed.plans.workforce.feed import LAYOUT, read_workforce_feed
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.scratch import new_scratch_path


def feed_delivery_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    term: str | None = TERM,
    settings_file: str = EXAMPLE_SETTINGS,
) -> DataFrame:
    """Deliver both feeds using `settings_file` and return the records of the delivered files."""
    settings = FeedSettings.from_file(settings_file)
    sources = Sources.from_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "delivery")
    feeds = deliver_feeds(sources, output_dir, as_of, term, settings)
    return union_all(feed.records() for feed in feeds)


def feed_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str | None = TERM
) -> DataFrame:
    """Report whether each sign-on ID's records load downstream fully, partially or not at all."""
    sources = Sources.from_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "delivery")
    workforce_feed, student_feed = deliver_feeds(sources, output_dir, as_of, term)
    workforce_loaded_df = read_workforce_feed(
        spark, workforce_feed.delivery.path, f"{output_dir}/broken-workforce"
    )
    students_loaded_df = read_student_feed(
        spark, student_feed.delivery.path, f"{output_dir}/broken-students", as_of.year
    )
    students_sent_df = format_feed_fields(student_feed.roster.read())
    results_by_feed = {
        "workforce": reviews.reconcile(
            workforce_feed.roster.read(), workforce_loaded_df, LAYOUT, "pers_net_id"
        ),
        "student": reviews.reconcile(
            students_sent_df, students_loaded_df, feed_layout(), "udcid"
        ),
    }
    return union_all(
        df.select(F.lit(feed).alias("feed"), "*")
        for feed, df in results_by_feed.items()
    )


def stale_feed_members(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str = TERM
) -> DataFrame:
    """Return feed members who need an access review because they are not employed or registered."""
    return reviews.find_stale_members(Sources.from_folder(spark, data_dir), as_of, term)
