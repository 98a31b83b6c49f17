"""Structured Streaming jobs.

Each job has two entry points. A ``*_writer`` takes any streaming DataFrame, from files or a message
queue, and returns a ``DataStreamWriter`` on which the caller sets a trigger and a checkpoint location.
A ``stream_*`` job replays a warehouse table through that writer, for backfills and dry runs.

Tills can be offline for weeks, so these jobs never drop late-arriving data.
"""

from tillhouse.streaming.publishing import (
    stream_feed_intake,
    stream_publish_products,
    stream_publish_sales,
)
from tillhouse.streaming.sales import (
    stream_baskets,
    stream_daily_turnover,
    stream_error_rates,
)
from tillhouse.streaming.stock import (
    stream_sales_after_stockout,
    stream_stock_positions,
)

__all__ = [
    "stream_baskets",
    "stream_daily_turnover",
    "stream_error_rates",
    "stream_feed_intake",
    "stream_publish_products",
    "stream_publish_sales",
    "stream_sales_after_stockout",
    "stream_stock_positions",
]
