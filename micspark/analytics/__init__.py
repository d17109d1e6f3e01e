"""Surveillance analyses implemented as DataFrame transformations."""
