"""A Spark lending warehouse that builds monthly marts and quality reports from statistics and FX rate deliveries."""

__version__ = "0.1.0"
