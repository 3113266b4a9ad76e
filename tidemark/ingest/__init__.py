"""Batch ingestion: publish polled responses as messages and parse messages into typed rows."""
