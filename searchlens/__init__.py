"""searchlens: search-quality analytics on Spark.

The package turns a shop's raw search-funnel event log (searches, ranked results,
views, clicks, cart additions and purchases) into search-quality metrics: event
counts, zero-result rate, click-through rate, success rate and nDCG, by time
window and by dimension, in batch and as Structured Streaming jobs.

Layout:

* ``functions``  column expressions (time parsing, JSON checks, text normalization)
* ``sources``    readers for topic records, legacy JSON lines and reference tables
* ``operators``  DataFrame -> DataFrame building blocks (decode, attribute, aggregate)
* ``plans``      whole jobs over a folder of input tables, batch and serving
* ``streaming``  the same jobs as streaming queries with checkpoints
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schemas", "session"]
