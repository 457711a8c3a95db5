"""Spark-native warehouse for monthly instant-payment statistics.

The package lands raw yearly extracts, cleans them into a typed table,
models them as a hash-keyed star schema, checks every layer and answers
business questions on the star.  Everything is expressed with the
DataFrame API so Catalyst plans the work and the same code runs on a
laptop or a large cluster.

Layout:

* ``paymart.functions`` -- column expressions (label cleaning, money and
  count parsing, age banding, surrogate keys, month parts).
* ``paymart.sources`` -- reading extracts and publishing stored tables.
* ``paymart.operators`` -- reusable DataFrame operators (aggregates,
  joins, windows, top-k, profiles, sketches, graph and model helpers).
* ``paymart.plans`` -- the payments domain: cleaned layer, star schema,
  quality checks, business reports and the refresh jobs.
* ``paymart.streaming`` -- continuous landing and running monthly totals.
* ``paymart.jobs`` -- every job as ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
