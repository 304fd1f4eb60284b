"""Reconcile the deal counts of a CRM, a web-analytics tool and an ad platform on Spark."""

from crosstally.sources.feeds import Feeds
from crosstally.sources.warehouse import Warehouse

__all__ = ["Feeds", "Warehouse"]
__version__ = "0.2.0"
