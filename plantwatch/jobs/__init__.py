"""Batch jobs that read an input, write tables or files, and are safe to rerun."""
