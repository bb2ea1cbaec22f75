"""academart: a Spark-native academic-records data mart.

Raw registry exports (students, courses, attendance, exams, surveys, ...)
are read with declared schemas, cleaned with reusable DataFrame operators,
modelled into a star schema (five dimensions and an engagement fact) and
published to catalog tables, with reports on data quality along the way.

Sub-packages:

* ``functions`` -- Column -> Column helpers (stripping, recoding, dates).
* ``operators`` -- DataFrame -> DataFrame building blocks (dedup, modes,
  medians, null-safe joins, gapless numbering, graph fixpoints, sketches).
* ``sources``   -- raw-table ingest, CSV export/import, workbooks, publishing.
* ``plans``     -- the cleaners, the star schema and the analytic reports.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- one callable per end-to-end job, taking a source folder.
"""

__version__ = "0.1.0"
