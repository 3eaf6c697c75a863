"""Structured Streaming jobs: star schema fan-out, dashboard feeds, recommendation serving."""
