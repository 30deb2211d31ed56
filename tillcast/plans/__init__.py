"""Batch jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write tables
or models also take an output directory, which defaults to a temporary directory that exists for the
lifetime of the Spark application.
"""
