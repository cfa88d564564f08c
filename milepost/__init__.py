"""Milepost: road-accident analytics on Spark, from daily CSV drops to marts and models."""

__version__ = "0.1.0"
