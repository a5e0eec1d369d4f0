"""Reusable DataFrame operators: lookup joins, quality rules, sinks, previews and aggregation helpers."""
