"""The standard reports."""
