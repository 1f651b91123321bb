"""Readers and writers for the stored tables and landed batch files."""
