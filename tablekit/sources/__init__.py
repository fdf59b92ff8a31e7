"""Readers: delimited text, JSON exports, JDBC tables and stored tables."""
