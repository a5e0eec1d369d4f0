"""Streaming flows and helpers to run them until caught up or until stopped."""
