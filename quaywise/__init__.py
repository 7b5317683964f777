"""quaywise: Spark-native analytics for real-time SIRI stop-monitoring feeds.

The package turns raw stop-monitoring messages (Kafka records or a landing log of
single-stop HTTP polls) into typed stop visits, measures departure delays per
journey, stop and hour, estimates where each train is between two stops, and
publishes the results as tables for reporting. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark built-ins, so the same code
runs in batch and under Structured Streaming.

Layout:

* ``sources``   - table readers, the fixed feed schema, Kafka / folder topics.
* ``functions`` - column expressions (time parsing, delays, leg progress).
* ``operators`` - relational building blocks (flattening, aggregates, as-of
  lookups, ranking, validation).
* ``plans``     - end-to-end batch queries taking ``(spark, tables_dir)``.
* ``streaming`` - long-running Structured Streaming jobs and their sinks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
