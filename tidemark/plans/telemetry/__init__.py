"""Pipelines for readings from radio sensors with intermittent connectivity to their collector."""
