"""tidewater: turn nested profile records from HTTP APIs and message topics into typed tables.

The library is a set of Spark DataFrame transforms that run unchanged on batch and
streaming input, plus the jobs built from them:

* ``functions``  - Column -> Column helpers (name and address formatting, the MD5
  decimal hash, UTF-8 decoding, UTC calendar helpers, number parsing).
* ``operators``  - DataFrame -> DataFrame transforms over API responses, topic
  messages and the landed profile table.
* ``sources`` / ``sinks`` - readers and writers at the edges (Parquet tables, Kafka,
  the HTTP API, S3-compatible object stores, versioned table replacement).
* ``streaming``  - Structured Streaming jobs (landing, first-seen users, windowed
  counts) with checkpoints.
* ``plans``      - one function per published job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
