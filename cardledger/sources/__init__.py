"""Readers and writers for input tables, landing files, the CSV log and persisted tables."""
