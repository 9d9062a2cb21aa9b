"""Audience analytics for live-streaming platforms, on Apache Spark."""

from viewtide.periods import Period
from viewtide.plans.backfill import backfill
from viewtide.plans.dashboard import Dashboard
from viewtide.plans.land import land_polls
from viewtide.plans.refresh import refresh
from viewtide.session import build_session
from viewtide.sources.warehouse import Warehouse

__all__ = [
    "Dashboard",
    "Period",
    "Warehouse",
    "backfill",
    "build_session",
    "land_polls",
    "refresh",
]
