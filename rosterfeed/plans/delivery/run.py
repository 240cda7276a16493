"""Build and deliver the workforce and student feeds using shared settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.text import null_if_empty
from rosterfeed.plans.delivery.settings import FeedSettings
from rosterfeed.plans.students.feed import build_student_table, export_student_feed
from rosterfeed.plans.workforce.feed import build_workforce_table, export_workforce_feed
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.feeds import LINE_END, FeedDelivery
from rosterfeed.sources.tables import StoredTable


@dataclass(frozen=True)
class Feed:
    """A roster table and the feed delivery exported from it."""

    roster: StoredTable
    delivery: FeedDelivery

    def records(self) -> DataFrame:
        """Read the delivered feed as one row per line: `file_name` and `line` (null if empty)."""
        lines_df = self.roster.spark.read.text(self.delivery.path, lineSep=LINE_END)
        file_name = F.lit(self.delivery.path.rpartition("/")[2])
        return lines_df.select(
            file_name.alias("file_name"), null_if_empty("value").alias("line")
        )


def deliver_feeds(
    sources: Sources,
    output_dir: str,
    as_of: datetime,
    term: str | None = None,
    settings: FeedSettings = FeedSettings(),
    strict: bool = False,
) -> tuple[Feed, Feed]:
    """Rebuild the workforce and student rosters, then overwrite both feeds.

    Rosters are written under `<output_dir>/rosters`, and feeds to `<output_dir>/workforce` and
    `<output_dir>/students`. Neither feed is modified unless both builds succeed.
    """
    workforce_table, student_table = (
        StoredTable(sources.spark, f"{output_dir}/rosters/{name}")
        for name in ("workforce", "students")
    )
    build_workforce_table(
        sources, workforce_table, as_of, term, strict, settings.job_rules
    )
    build_student_table(
        sources,
        student_table,
        term,
        settings.programs,
        settings.lexical,
        settings.no_street,
    )
    workforce_delivery = export_workforce_feed(
        workforce_table,
        f"{output_dir}/workforce",
        strict,
        settings.workforce_file,
        labels=settings.workforce_labels,
    )
    student_delivery = export_student_feed(
        student_table,
        f"{output_dir}/students",
        strict,
        settings.student_file,
        labels=settings.student_labels,
        date_format=settings.date_format,
    )
    return Feed(workforce_table, workforce_delivery), Feed(
        student_table, student_delivery
    )
