"""ledgerline: clean raw customer and order extracts and report on sales, on Spark.

The library is a set of DataFrame -> DataFrame transforms built from Spark's own
functions, grouped by role:

* ``ledgerline.functions``  column rules: missing tokens, Unicode trimming, mixed
  date formats, status vocabulary, amount parsing, display formatting.
* ``ledgerline.operators``  table operators: latest-row dedup, exact and approximate
  group medians, null-safe joins, size-checked broadcast, top-k and row numbering.
* ``ledgerline.sources``    readers and writers: Parquet extracts, raw CSV
  extracts, stored tables and reports, JSON records.
* ``ledgerline.plans``      the jobs: cleaning, enrichment, the four reports,
  data-quality metrics, audits and report views.
* ``ledgerline.streaming``  incremental versions of cleaning and reporting.
* ``ledgerline.jobs``       one function per job taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "session"]
