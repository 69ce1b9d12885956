"""Readers and writers: stored tables, broker records, collector log files."""
