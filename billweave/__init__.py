"""billweave: fixed-width ingestion, incremental master/detail loading and
reconciliation as Spark DataFrame jobs.

The package is organised by layer:

* ``functions`` - ``Column`` transforms (slicing, dates, amounts, codes, keys).
* ``sources``   - readers and writers for extracts, layouts and tables.
* ``operators`` - generic table operators (record landing, layout parsing,
  key-preserving deduplication, consecutive ids, lookups, audits, sketches).
* ``plans``     - the medical-bill import and its reports, composed from the
  operators; every job takes ``(spark, data_dir)``.
* ``streaming`` - incremental staging of extract files with Structured Streaming.
"""

__version__ = "0.1.0"
