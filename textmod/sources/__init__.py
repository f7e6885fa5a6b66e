"""Readers and writers: stored tables, CSV, request bodies, models and run history."""
