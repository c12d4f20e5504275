"""Ingest, clean, serve and analyse social-media posts ("pins") with Apache Spark."""

__version__ = "0.1.0"
