"""Resumable streaming jobs that process incoming files, sales and requests."""
