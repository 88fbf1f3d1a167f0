"""Readers for the trip and station feeds, and the flattened DataFrames used by every analysis."""
