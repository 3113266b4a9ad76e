"""Reports and audits.

Each module defines DataFrame transformations that work on any tables with the required columns,
followed by named queries that apply them to the datasets in a data directory.
"""
