"""tierflow: tiered batch and streaming analytics for a games results lake, on Spark.

Raw athlete biographies, per-event results and a topic of result records move
through bronze, silver and gold tiers; reports, quality checks, streams and
models are built from the same DataFrame operators.

Sub-packages:

* ``functions`` -- column expressions (text clean, number parsing, medals,
  birth dates, JSON records).
* ``sources`` -- readers and writers: Parquet tiers, landing CSV lines, topics,
  JDBC databases.
* ``operators`` -- DataFrame -> DataFrame building blocks (clean, dedup,
  enrichment, medal tables, quality checks, graph clusters, statistics).
* ``plans`` -- jobs over a folder of tables, one function per report or tier.
* ``streaming`` -- Structured Streaming jobs over the result topic.
"""
