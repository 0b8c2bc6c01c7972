"""Structured Streaming versions of the loads: landing files are read as they arrive,
progress is kept in a checkpoint folder, and sinks are replay-safe so a stopped query
restarts without losing or double counting rows."""
