"""Readers for the three raw sources and sinks for the warehouse tables."""
