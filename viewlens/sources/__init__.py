"""Readers and writers: log tables, daily JSON Lines files, landed lines, CSV and JDBC."""
