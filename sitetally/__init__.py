"""Procurement, fleet and workforce reporting for construction sites, on Apache Spark."""

__version__ = "0.1.0"
