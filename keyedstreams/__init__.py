"""Keyed event-stream operators on Spark DataFrames.

Topics land as tables of ``key, value, topic, partition, offset, timestamp``.
The package decodes their payloads, routes and reshapes records, joins
streams within a time bound, aggregates per key and per window with event
time and late-data rules, throttles updates, and keeps results as tables
that can be queried by key.  Every operator is a function from DataFrame to
DataFrame, built from Spark SQL expressions so that Catalyst plans it.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
