"""Structured Streaming jobs: landed snapshots, cleaning, enrichment and
per-poll or per-hour aggregates, each with a checkpoint so a restart
continues where it stopped without losing or repeating rows."""
