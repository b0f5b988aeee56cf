"""Market tick analytics on Spark.

Decodes exchange ticker frames into a typed tick table, builds gap-filled
minute and 5-minute series, volume-weighted average prices, additive rollups
that streaming jobs keep current, feed-health reports and data-quality checks.

Layout:

* ``functions`` - column expressions (time buckets, NaN-safe sums, frame
  decoding) that stay inside Spark's generated code.
* ``sources`` - readers and writers of the stored tables.
* ``operators`` - DataFrame-to-DataFrame building blocks (spines, bars,
  gap detection, checks).
* ``plans`` - the reports and table builds, as functions of a session and a
  table folder.
* ``streaming`` - incremental maintenance with Structured Streaming.
"""

__version__ = "0.1.0"
