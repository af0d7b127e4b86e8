"""txnrisk: payment-risk scoring and fraud marts on Apache Spark.

The package turns a log of JSON payment messages (or a table of landed
payments) into a scored Bronze table, a cleaned Silver view, a customer
dimension with real type-2 history, an incrementally maintained fraud fact
table, data-quality verdicts and dashboard reports.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own relational
operators, so Catalyst plans it and it runs unchanged from a laptop to a
cluster.

Layout:

* ``txnrisk.config``     thresholds, weights, windows and word lists
* ``txnrisk.schemas``    the event, Bronze, Silver, dimension and fact schemas
* ``txnrisk.functions``  column expressions (rule names, segments, keys, calendar)
* ``txnrisk.sources``    table reads, message decoding/encoding, sinks
* ``txnrisk.operators``  scoring, staging, marts, history, merge, quality, reports
* ``txnrisk.streaming``  the Structured Streaming ingest
* ``txnrisk.plans``      ready-to-run jobs taking ``(spark, data_dir)``
"""

from txnrisk.config import DEFAULT_CONFIG, RiskConfig

__all__ = ["DEFAULT_CONFIG", "RiskConfig"]
