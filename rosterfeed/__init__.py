"""Spark jobs for point-in-time rosters, delimited feeds and a grant ledger from university data."""

from rosterfeed.session import build_session
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.tables import StoredTable

__all__ = ["Sources", "StoredTable", "build_session"]
