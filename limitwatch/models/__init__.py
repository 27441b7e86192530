"""Spark MLlib models for planning the next mailing."""
