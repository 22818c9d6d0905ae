"""Whole jobs: sources, operators and sinks tied together, with paths given by the caller."""
