"""Warehouse, reports, streams and models for telecom field operations, on Spark."""
