"""Data-quality audits."""
