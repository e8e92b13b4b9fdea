"""Load, clean and analyse monthly snapshots of a short-term-rental marketplace on Apache Spark."""

from staylake.datasets import CALENDAR, LISTINGS, REVIEWS
from staylake.session import build_session
from staylake.sources.folders import open_market
from staylake.sources.raw_history import RawHistory
from staylake.sources.results import ResultStore
from staylake.sources.warehouse import Warehouse

__all__ = [
    "CALENDAR",
    "LISTINGS",
    "REVIEWS",
    "RawHistory",
    "ResultStore",
    "Warehouse",
    "build_session",
    "open_market",
]
