"""snapseries: long-term histories from short, overlapping metric snapshots.

A code-hosting API reports a repository's views and clones for the last 14
days only, its top referrers and paths as trailing 14-day lists, and its star
and fork counts as event lists capped upstream.  This package turns those
rolling snapshots into complete long-term histories for a whole fleet of
repositories in one Spark job: ``repo`` is an ordinary key column.

Layout:

* ``functions`` - column expressions (UTC days, end-anchored bins, file
  stamps, name checks, JSON export).
* ``sources``   - table loading, snapshot CSV text parsing, API payload
  flattening and versioned sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (reconciliation,
  resampling, leaders, counters, quality checks, summaries).
* ``plans``     - end-to-end jobs of ``(spark, root)`` that read the landed
  tables under ``root`` and return one result DataFrame each.
* ``streaming`` - Structured Streaming twins of the batch jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
