"""tidemark: live migration of keyed document data on Apache Spark.

A bulk snapshot and an unordered, repeatable change stream are merged into one
destination so that, per document, the newest version wins and deleted
documents stay deleted (the high-water-mark rule). The copy is then checked
with sharded checksums and row-level diffs, and the run is monitored through
outcome counts, lag statistics and per-minute rates.

Sub-packages:

* ``functions`` - column expressions: names and keys, content fingerprints,
  shard ids, ordered scans and exact order statistics.
* ``sources``   - table readers with declared schemas, batch and streaming.
* ``operators`` - DataFrame -> DataFrame building blocks (replication,
  verification, monitoring, change-feed statistics, load traffic).
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming jobs (live replication, keyed
  high-water-mark state, streaming monitoring).
"""

__version__ = "0.1.0"
