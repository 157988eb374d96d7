"""tidemark: event streams to trustworthy training data, on Spark.

The package is organised by layer:

* ``sources``   – readers for the message log, landed tables and labelled CSV archives.
* ``functions`` – reusable ``Column`` expressions (JSON contracts, time parsing, encodings).
* ``operators`` – DataFrame -> DataFrame building blocks (decode, quality, curation,
  feature serving, training, evaluation, scoring, monitoring).
* ``plans``     – named jobs over a folder of tables; each takes ``(spark, tables_dir)``.
* ``streaming`` – Structured Streaming jobs that run the same operators per micro-batch.
"""

__all__ = ["spec"]
