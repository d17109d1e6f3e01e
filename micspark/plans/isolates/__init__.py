"""Analyses that count each isolate once."""
