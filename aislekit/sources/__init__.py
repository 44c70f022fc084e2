"""Readers and writers: raw tables, day-partitioned sinks, review files,
supplier CSV exports and rate samples."""
