"""leadspark: propensity scoring of sales contacts on Apache Spark.

The package turns raw contact exports, language-model enrichment replies,
scoring-service logs and exported scores into labelled training tables,
features, trained classifiers, ranked outreach lists and monitoring reports.
Everything is a DataFrame transformation, so the same code runs on a laptop
and on a cluster.

Sub-packages:

* ``sources``   - reading the raw tables and logs, writing checked tables.
* ``functions`` - column expressions: features, hashing, statistics.
* ``operators`` - DataFrame -> DataFrame building blocks (labels, splits,
  encoders, ranking metrics, drift tests, monitoring aggregates).
* ``plans``     - end-to-end jobs that compose operators over the tables of a
  data folder; each takes ``(spark, folder)`` and returns a DataFrame.
* ``streaming`` - the always-on forms of scoring, log archiving and windowed
  alerts, built on Structured Streaming.
"""

__version__ = "0.1.0"
