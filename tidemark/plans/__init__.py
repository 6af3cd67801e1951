"""Runnable jobs. Each takes a SparkSession and the folder holding the
source tables (``<name>.parquet``), plus optional parameters, and returns
the job's result as a DataFrame. Jobs that maintain tables also write them.
"""
