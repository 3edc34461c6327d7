"""cuvee: train wine-quality classifiers on Spark and score streams of lab readings with them.

The package is organised the way a Spark job is:

- ``functions``  column expressions (number parsing, labels, keys, JSON codecs)
- ``sources``    tables, landing CSV lines and topics (file-backed or Kafka)
- ``operators``  DataFrame-to-DataFrame building blocks (samples, metrics, ranking, dedupe)
- ``models``     frozen tree ensembles, MLlib training and tuning, run tracking, model registry
- ``plans``      the named jobs, each a function of ``(spark, tables_dir)``
- ``streaming``  Structured Streaming jobs and their exactly-once batch commit
"""

__version__ = "0.1.0"
