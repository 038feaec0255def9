"""Demand and price analytics for GPU rental marketplaces, on Apache Spark."""
