"""wxflow: weather-station loading and metrics on Apache Spark.

The library turns landed weather-service responses into a station dimension
and an observation fact table, keeps both current with incremental upserts
(batch or Structured Streaming), and computes per-station metrics over them.

Layout:

- ``functions``: column expressions (exact rounding, ISO 8601 text, JSON typing).
- ``sources``: table readers and writers, payload parsing, rosters, fetching.
- ``operators``: DataFrame-to-DataFrame building blocks (metrics, windows,
  validation, merges).
- ``plans``: whole load flows built from the operators.
- ``streaming``: the same flows driven by Structured Streaming.
- ``jobs``: ready-made jobs that read a folder of tables and return a result.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
