"""Readers for landed review pages, rating answers and stored tables."""
