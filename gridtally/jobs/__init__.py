"""Batch job entry points that read input directories, run operators in order and publish the results."""
