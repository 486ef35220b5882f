"""tradeflow: change-data-capture feeds of a trading database turned into
current nested trade documents, histories, audits and changelogs on Spark.

Subpackages:

* ``sources``    read Kafka-shaped feed tables and exports, batch or streaming
* ``functions``  column expressions: JSON decoding, key encoding, time units
* ``operators``  DataFrame -> DataFrame building blocks (latest row per key,
                 child-collection fold, document assembly, audits, ...)
* ``plans``      whole jobs over a data folder, one function per published query
* ``streaming``  Structured Streaming versions of the jobs
"""
