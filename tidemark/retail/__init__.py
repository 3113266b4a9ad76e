"""Queries on the sample retail warehouse deployed alongside the feed tables."""
