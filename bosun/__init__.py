"""bosun: analytics, integrity audits and validated changes for boat-booking
data, written as Spark DataFrame jobs.

Parts:

* ``bosun.model`` - declared schemas, keys, widths, references, row rules
* ``bosun.sources`` - typed reading, loading with a quarantine, the interval table
* ``bosun.functions`` - column expressions (key text, names, field cleaning, dates, distances)
* ``bosun.operators`` - arg-max with ties, division, interval joins, batch helpers
* ``bosun.plans`` - the queries: analytics, trip view, listings, reports, checks, audit, changes
* ``bosun.streaming`` - the streaming trip checks
* ``bosun.jobs`` - one entry point per query, ``(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"
