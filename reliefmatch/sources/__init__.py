"""Readers and writers: stored tables, feed streams, result-table sinks and feed publishing."""
