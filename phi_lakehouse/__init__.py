"""Health-records lakehouse jobs on Spark.

The package turns raw patient and encounter extracts into de-identified silver tables,
quarantines malformed lines, applies subject erasure, audits data quality, profiles raw
columns, publishes role-specific views, computes 30-day readmission rates by cohort and
summarizes storage access logs.  Everything runs as DataFrame plans made of built-in Spark
expressions, so Catalyst prunes, pushes down and code-generates the work.

Layout:

* ``functions``  column-expression builders (strict parsing, keyed tokens, patterns)
* ``sources``    readers for raw extracts, access logs and published tables; writers
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      whole jobs that read tables, run operators and publish results
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
