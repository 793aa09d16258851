"""Metric views: named dimensions and measures that every consumer computes the same way."""
