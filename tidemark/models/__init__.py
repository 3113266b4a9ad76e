"""Models trained on the feed tables with Spark ML."""
