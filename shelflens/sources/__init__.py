"""Readers and writers for the tables, feeds and results shared between jobs."""
