"""Ingest, audit and analyse cryptocurrency price, chain tip and fee feeds with PySpark."""
