"""Football scouting analytics on Spark.

The package turns stored crawl documents (profile pages, market-value JSON,
performance pages and live-score pages) into typed player tables, answers
ranking and summary questions about player value, trains value models, and
renders daily live-score reports.  Every job is a DataFrame plan: Catalyst
plans it, executors run it, and nothing is collected to the driver except
small, bounded results (pivot values, model coefficients).

Layout:

* ``sources``   reading and writing tables (Parquet, CSV, dated snapshots).
* ``functions`` column expressions: cleaning rules and HTML/JSON selection.
* ``operators`` reusable DataFrame steps (keep-first, newest snapshot, ...).
* ``plans``     the jobs themselves, one function per question.
* ``streaming`` incremental ingest and live-score refresh.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
