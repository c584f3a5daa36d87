"""assetlens: IT asset-fleet and software-license analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   - reading the raw tables and writing result tables (overwrite, append,
  upsert, partition replace, clustered rewrite, CSV export).
* ``functions`` - column expressions: day-count parsing, risk bands, expiry flags,
  JSON reply cleaning, keyword classification.
* ``operators`` - reusable DataFrame operators: skew-safe exact percent rank, bottom-n
  by distinct value, rule filters as data, greedy license allocation, HTML table rows.
* ``plans``     - the jobs themselves, one module per workload (intelligence, health,
  classification, transfers, lookup, web tables, fleet insights).
* ``streaming`` - incremental delivery of the asset feed.

Importing the package has no side effects; every job takes its inputs as arguments.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
