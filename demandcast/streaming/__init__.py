"""Structured Streaming jobs over order lines and landing extracts.

The first-arrival stream keeps each distinct line in the streaming state store and emits it
once; the continuous views (calendar-week demand, series activity, daily totals with a
cut-off) read that output, so a line counts once however often it is re-delivered. Every
sink writes one folder per micro-batch id, once: a batch replayed after a restart changes
nothing. Progress lives in each query's checkpoint folder.
"""

from demandcast.streaming.order_lines import OrderLineStreams, read_line_stream

__all__ = ["OrderLineStreams", "read_line_stream"]
