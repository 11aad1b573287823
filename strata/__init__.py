"""strata: daily landing drops turned into clean, queryable history on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and small jobs built from them:

* ``strata.functions``  column expressions (cleaning, hashing, repeatable draws, dates)
* ``strata.sources``    delivered tables, landing folders, exports
* ``strata.operators``  latest-per-key, SCD2 history, quality checks, upserts, numbering,
                        sampling and aggregates
* ``strata.plans``      the sports-federation model (entity configs) and its daily jobs
* ``strata.streaming``  incremental bronze ingest, incremental history and the medallion flow
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
