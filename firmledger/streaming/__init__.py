"""Streaming jobs that incrementally update warehouse tables and accept arbitrarily late data."""

from firmledger.streaming.facts import (
    stream_finance_fact,
    stream_finance_headcount_join,
)
from firmledger.streaming.feeds import stream_load_monitor, stream_registry_dedup
from firmledger.streaming.histories import (
    stream_category_history,
    stream_yearly_metrics,
)
from firmledger.streaming.ingest import stream_delivery_ingest

__all__ = [
    "stream_category_history",
    "stream_delivery_ingest",
    "stream_finance_fact",
    "stream_finance_headcount_join",
    "stream_load_monitor",
    "stream_registry_dedup",
    "stream_yearly_metrics",
]
