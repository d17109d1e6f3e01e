"""Surveillance coverage and data sources."""
