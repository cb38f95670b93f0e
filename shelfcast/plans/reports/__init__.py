"""Reporting jobs for demand, outliers and features."""
