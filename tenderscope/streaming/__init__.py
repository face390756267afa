"""Streaming upkeep of the landing table from delta exports."""
