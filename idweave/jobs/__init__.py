"""Batch entry points.

Each job takes a session and an input directory and returns a DataFrame. Jobs that publish their
results also take an output directory, and return the published data read back from it.
"""
