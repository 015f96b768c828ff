"""changeloom: change-data-capture analytics on Spark.

Turns row-level change streams (insert, update, delete envelopes read from a
message topic or its archive) into a typed change log, versioned rows, an exact
current-state replica and aggregates that stay exact as rows change.

Layout:

* ``spec``       table specs (columns, types, keys) that every operator derives
                 its envelope, log and version schemas from.
* ``sources``    readers for topic archives, table dumps and declarations.
* ``functions``  column-level building blocks (JSON envelopes, characters,
                 keyed winners, ordered scans, where-dictionaries).
* ``operators``  DataFrame -> DataFrame operators, usable in batch and streams.
* ``streaming``  restartable Structured Streaming jobs and idempotent sinks.
* ``plans``      ready-made jobs that read a data folder and run one query.
"""

__version__ = "0.1.0"
