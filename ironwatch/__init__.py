"""ironwatch: predictive-maintenance analytics for equipment sensor streams on Spark.

The package turns raw sensor messages into clean readings and window features, scores failure risk, raises
alerts, recommends maintenance, routes notifications, closes the human-review loop and evaluates the risk
models.  Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the same
code serves batch tables and the micro-batches of a stream.

Layout:
    sources/    readers and parsers for the raw inputs (sensor messages, run-to-failure text files)
    functions/  reusable column expressions (normalisation, rounding, level ranks, label maps)
    operators/  the relational building blocks (windows, keyed merges, scoring, alerts, joins, metrics)
    plans/      named jobs and dashboard queries over a folder of tables: ``query(spark, tables_dir, ...)``
    streaming/  Structured Streaming drivers that run the same operators continuously
"""

__version__ = "0.1.0"
