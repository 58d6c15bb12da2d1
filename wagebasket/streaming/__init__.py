"""Structured Streaming jobs that incrementally update stored results as source rows arrive."""

from wagebasket.streaming.alerts import PriceAlerts
from wagebasket.streaming.annual import AnnualPrices, WagePriceLevels
from wagebasket.streaming.feed import Feed
from wagebasket.streaming.ingest import PayrollIngest
from wagebasket.streaming.latest import LatestPrices

__all__ = [
    "AnnualPrices",
    "Feed",
    "LatestPrices",
    "PayrollIngest",
    "PriceAlerts",
    "WagePriceLevels",
]
