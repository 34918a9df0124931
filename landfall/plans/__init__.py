"""End-to-end jobs and named queries.

Every query takes (spark, folder), where ``folder`` holds the line tables as
Parquet (``record_lines``, ``location_lines``, ``landing_files``,
``saved_centers``, ``embeddings``), and returns a DataFrame.  Jobs that read
and write landing areas take their paths as arguments.
"""
