"""Approximate aggregations that shuffle small mergeable sketches instead of sorting the data."""
