"""profileflow: ingest nested JSON user profiles into tables and change topics on Spark.

The package moves API answers through validation, flattening, id assignment,
table appends, change capture onto a message log, envelope decoding and CSV
export, and reports on every stage. Everything is expressed as DataFrame or
Structured Streaming plans so it runs unchanged from one machine to a cluster.
"""

__version__ = "0.1.0"
