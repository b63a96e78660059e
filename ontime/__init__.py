"""ontime: flight-delay analytics on Spark.

The package cleans monthly on-time exports, reports delays by airport, route,
carrier, weekday and hour, trains and tunes a decision-tree classifier of
departures 40 or more minutes late, scores flights in batch or with Structured
Streaming, keeps the scores in a keyed table and answers lookups and
model-quality questions over that table.

Every function is a DataFrame transformation or a small job built from them;
nothing leaves Spark except fitted model metadata.
"""

__version__ = "0.1.0"
