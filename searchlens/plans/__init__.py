"""Whole jobs over a folder of landed input tables.

Every job takes a SparkSession and the folder holding the landed tables
(``event_log``, ``legacy_event_lines``, ``shopper_profiles``, ``ranker_releases``)
and returns a DataFrame. Jobs that must write a table write it under the
session's shared checkpoint folder and return the table read back.
"""
