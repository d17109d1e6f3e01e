"""Sketches, samples and statistical models."""
