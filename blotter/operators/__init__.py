"""Reusable DataFrame transformations for event tables with date, location and category columns."""
