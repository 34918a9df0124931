"""landfall: Spark jobs that clean delimited landing-zone text and cluster its locations.

The package is organised by layer:

* ``functions`` -- Column expressions (key rules, field access, number parsing,
  nearest-center geometry).  They work on any DataFrame with a string column.
* ``sources`` -- readers for text landing areas and line tables, listings and
  scratch locations.
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning,
  header handling, point extraction, k-means, saved-model scoring, sketches,
  per-file reports, keyed merges).
* ``plans`` -- end-to-end jobs that read and write paths, and the named
  queries over a folder of line tables.
* ``streaming`` -- Structured Streaming versions of the cleaning, validation
  and scoring jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
