"""Readers and writers for external systems: files, topics and databases."""
