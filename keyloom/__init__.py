"""keyloom: keyed event-log and changelog analytics on Spark.

The library turns a partitioned message log (topic, partition, offset, key,
value, ts) into the results a stream-processing backend keeps: record
transforms, word and key counts, latest-value tables with deletes,
retracting aggregates, record-defined sliding windows with late-data rules,
bulk lookups on materialized stores, and validation and derivation of typed
game facts.  Every operator is a plain ``DataFrame -> DataFrame`` function
so that Catalyst plans the whole job; ``keyloom.plans`` holds the named
jobs, ``keyloom.streaming`` the Structured Streaming versions.
"""

__version__ = "0.1.0"
