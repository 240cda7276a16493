"""Named job steps for logging and error context, and as-of labels for resuming a job."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from rosterfeed.errors import StepError

log = logging.getLogger(__name__)


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the start and end of a step, and wrap any failure in a `StepError` with its name."""
    log.info("%s started at %s", name, _now_iso())
    try:
        yield
    except Exception as error:
        log.error("%s failed at %s", name, _now_iso())
        raise StepError(name, error) from error
    log.info("%s ended at %s", name, _now_iso())


def format_as_of_label(as_of: datetime, *details: object) -> str:
    """Format the label that records a stored table's as-of time and any other build details."""
    return ", ".join([f"as of {as_of}", *map(str, details)])


def parse_as_of_label(label: str | None) -> datetime | None:
    """Parse the timestamp from a `format_as_of_label` label; return None for any other label."""
    if not label or not label.startswith("as of "):
        return None
    return datetime.fromisoformat(label.removeprefix("as of ").partition(",")[0])


def _now_iso() -> str:
    return datetime.now().isoformat(sep=" ", timespec="seconds")
