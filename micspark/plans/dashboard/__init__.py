"""Dashboard datasets."""
