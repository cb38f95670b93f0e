"""Input validation and data reconciliation jobs."""
