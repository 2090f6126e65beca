"""Scans, catalog access and sinks.

Readers take paths or table names as arguments and return DataFrames; sinks
take a DataFrame and a target path. Nothing here collects data to the driver.
"""
