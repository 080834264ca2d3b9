"""Streaming entry points.

Each job reads a table as a file stream, processes all available files, and returns its published
table. With ``poll_seconds`` it keeps running instead. When restarted with the same output folder,
it resumes from its checkpoint. No job uses a watermark, so late-arriving rows are always
processed.
"""
