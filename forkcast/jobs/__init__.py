"""Runnable jobs.

Each job takes a SparkSession and the input directory, and returns its main result. Jobs that write
tables, models or reports also accept ``out_dir``, which defaults to the run's scratch directory.
"""
