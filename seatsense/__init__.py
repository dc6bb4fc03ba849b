"""seatsense: booking and customer reports as Spark jobs.

The package turns three booking tables (bookable slots, bookings and users)
and two change logs into the daily demand and customer report, plus the
data-quality, incremental, streaming and model jobs built around it.

Layout:

* ``sources``   - declared table schemas, Parquet and JDBC readers, JSON and
  table writers.
* ``functions`` - column expressions: rounding rules, calendar labels, label
  standardisation and safe coercion.
* ``operators`` - DataFrame-to-DataFrame jobs over one or two tables.
* ``plans``     - whole reports and the ``(spark, source_dir)`` job entry
  points.
* ``streaming`` - Structured Streaming versions of the change-log jobs.
"""

__version__ = "0.1.0"
