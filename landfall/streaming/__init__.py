"""Structured Streaming versions of the cleaning, validation and scoring jobs.

Landing files are consumed as a file stream of line files: one Parquet file
per landed object with (path, line_no, value), the same layout as the line
tables.  Every job keeps its progress in a checkpoint folder, so a stopped
query resumes without losing or repeating a file.  Plain text files can be
cleaned as they land, too.
"""
