"""Readers and writers: stored tables, CSV exports, CSV lines and shared storage."""
