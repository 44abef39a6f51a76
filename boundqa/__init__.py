"""Quality assurance for releases of administrative-boundary data, as Spark jobs.

A release is a folder holding a manifest workbook and one zipped shapefile per
country and administrative level.  The package checks manifest rows (names,
country codes, file presence, sources, licences, links), unpacks and decodes the
archives into feature tables, checks projection, extent and polygon validity,
repairs invalid polygons and writes per-release reports.  Every step is a
DataFrame transformation, so many releases are checked in one run.

Modules:

* ``sources``   -- reading the input tables and decoding archives.
* ``functions`` -- column expressions and small per-batch helpers.
* ``operators`` -- DataFrame-to-DataFrame checks (manifest rules, geometry, verdicts).
* ``plans``     -- whole jobs of ``(spark, root)`` that read tables under ``root``.
* ``streaming`` -- Structured Streaming variants of the jobs.
"""

__all__ = ["session"]
