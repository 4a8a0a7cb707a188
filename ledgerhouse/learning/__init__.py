"""Spark MLlib models trained on the feeds and the mart."""
