"""Structured Streaming jobs: estimates upsert, report ingest, scorecards, activity."""
