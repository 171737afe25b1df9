"""Fitloom: raw data ingestion, model training and evaluation on PySpark DataFrames."""

__version__ = "0.1.0"
