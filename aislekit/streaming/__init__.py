"""Structured Streaming jobs: event rollup, order rollup, first-order
registry and labelling of newly dropped review files."""
