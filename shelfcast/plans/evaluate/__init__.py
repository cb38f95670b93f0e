"""Model evaluation, comparison and tuning jobs."""
