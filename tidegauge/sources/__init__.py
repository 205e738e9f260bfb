"""Schemas, readers and writers for the tables, directories and services that the jobs use."""
