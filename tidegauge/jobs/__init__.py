"""Batch jobs that validate input DataFrames and write results to output locations. All are safe to rerun."""
