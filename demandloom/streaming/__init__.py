"""Structured Streaming jobs for incoming feed lines and meter readings.

Each job is a function that takes input streams and an output folder and returns the started query.
It writes its tables and checkpoint to that folder and resumes from them on restart. The
``(spark, data_dir)`` entry points replay a stored table through the job and return the result.
"""
