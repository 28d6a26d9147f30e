"""Versioned table store with atomic multi-table commits."""
