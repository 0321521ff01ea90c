"""Readers and writers: JDBC extracts, delimited snapshots, the landing area."""
