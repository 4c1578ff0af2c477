"""Metrics, rankings and models built on lap data. Functions take and return DataFrames."""
