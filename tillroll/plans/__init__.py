"""Batch jobs and reports.

Each entry point takes ``(spark, data_dir)``, reads the input tables from ``data_dir`` and returns
a DataFrame. Jobs that persist data also take an output ``folder``, which defaults to a new folder
in the shared workspace.
"""
