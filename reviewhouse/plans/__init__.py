"""End-to-end jobs: ingest, transform, checks, refresh, replay."""
