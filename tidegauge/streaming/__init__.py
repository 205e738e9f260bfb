"""Structured Streaming jobs. Each keeps its checkpoint and tables in one folder and survives restarts."""
