"""Reports and table builds.

Each report exists at two levels: a function of DataFrames (for callers that
already hold the inputs, and for streams), and a ``*_job`` function of a
session and a table folder that reads the stored tables itself.
"""
