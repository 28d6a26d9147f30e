"""reviewhouse: customer-review analytics on Spark.

Landed review-feed pages and catalog-rating answers are parsed, flattened and
loaded (merge, replace or append) into stored review, line and catalog tables.
From those the library builds cleaned views, per-product summaries, rankings,
sentiment labels and data-quality checks, all as DataFrame operations.

Packages:

* ``functions``  column expressions (sentiment rules, rounding, time parsing)
* ``sources``    readers for landed pages, rating answers and stored tables
* ``operators``  DataFrame-to-DataFrame transformations and checks
* ``sinks``      versioned table store with atomic multi-table commits
* ``plans``      end-to-end jobs (ingest, transform, checks, refresh)
* ``streaming``  Structured Streaming variants of the incremental jobs
* ``jobs``       ready-to-run jobs over a data folder, ``cli`` runs them by name
* ``session``    the session settings the jobs are tuned for
"""

__version__ = "0.1.0"
