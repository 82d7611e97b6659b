"""Structured Streaming jobs that keep reports current as raw rows arrive."""

from tessera.streaming.feeds import (
    read_upserts, stream_category_affinity, stream_current_plan, stream_hourly_items, stream_runner_kpis,
)

__all__ = ["read_upserts", "stream_category_affinity", "stream_current_plan", "stream_hourly_items",
           "stream_runner_kpis"]
