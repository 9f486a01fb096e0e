"""Operational reports, implemented as DataFrame transformations."""
