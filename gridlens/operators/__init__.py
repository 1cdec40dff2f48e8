"""Batch operators: data quality, hourly features, holidays, events and reports."""
