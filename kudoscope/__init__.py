"""Spark-based engagement analytics for federated social networks.

Ingests polled API responses and produces note and reaction tables, reports, and outboxes of follow
and list requests.
"""

from kudoscope.session import build_session
from kudoscope.settings import Settings
from kudoscope.sources.landing import Landing
from kudoscope.sources.warehouse import Warehouse

__all__ = ["Landing", "Settings", "Warehouse", "build_session"]
