"""Downloading, loading, enriching and merging."""
