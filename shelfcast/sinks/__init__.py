"""Sinks for scratch tables, job outputs and updatable tables."""
