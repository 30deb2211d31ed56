"""Structured Streaming jobs.

Each job watches an input table for new Parquet files and checkpoints to its output directory.
Restarting with the same directory resumes the job without losing or duplicating rows.
"""
