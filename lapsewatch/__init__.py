"""lapsewatch: customer inactivity and revenue-at-risk analytics on Apache Spark.

Every public function takes and returns Spark DataFrames, so the work runs
as ordinary Spark jobs (joins, aggregations, windows, shuffles) and scales
with the cluster.  The modules are:

- ``sources``   read the raw tables with declared schemas, clean and load them,
                apply the account change feed and merge order batches;
- ``functions`` column expressions: text cleaning, exact rounding, tiers, formats;
- ``operators`` the analyses: customer profile, churn summaries, alerts,
                activity, data quality, approximate and model-based views;
- ``plans``     multi-step jobs: the weekly report, saved snapshots, weekly
                history over a run schedule, restartable backfills;
- ``streaming`` Structured Streaming versions of the order and account feeds.
"""

from lapsewatch.params import ChurnParams

__all__ = ["ChurnParams"]
