"""Structured Streaming versions of the jobs.

``jobs`` builds the streaming transformations (they also run on batch
DataFrames), ``sinks`` starts checkpointed queries, and ``replay`` feeds a
landed topic table through a query in arrival order, micro-batch by
micro-batch, for backfills and checks.
"""
