"""aislekit: Spark jobs for a grocery-delivery analytics team.

Four workloads, all written against the DataFrame API, MLlib and Structured
Streaming:

* the daily delivery mart (funnel flags, money, first orders) with its
  first-order registry, late-data refreshes and backfills;
* bulk labelling of customer reviews against a taxonomy mined from
  already-labelled reviews;
* monthly per-supplier sales reports, their export and reconciliation;
* a win-rate model on token-count features.

Sub-packages: ``functions`` (column expressions), ``sources`` (readers and
sinks), ``operators`` (DataFrame-to-DataFrame building blocks), ``plans``
(end-to-end jobs over a folder of tables) and ``streaming`` (continuous
versions of the incremental jobs).
"""

__version__ = "0.1.0"
