"""wardlens: hospital-encounter analytics on Spark.

The package turns a table of hospital encounters into the figures a hospital
operations dashboard shows: patient volume, bed occupancy, length of stay,
readmissions, satisfaction and revenue, per reporting period. Everything is a
lazy Spark ``DataFrame`` built from built-in expressions, so Catalyst prunes
columns, pushes the period filter into the Parquet scan and aggregates
map-side before any shuffle.

Layout:

* ``wardlens.functions`` - column expressions (cleaning, calendar, formats).
* ``wardlens.operators`` - generic table operators (filters, aggregates, ranking).
* ``wardlens.sources``   - table readers, CSV intake and CSV export.
* ``wardlens.plans``     - the reports, composed from the operators.
* ``wardlens.streaming`` - incremental versions of the reports and of intake.
* ``wardlens.jobs``      - one ``(spark, data_dir)`` entry point per report.
"""

from wardlens.schema import DEFAULT_PERIOD, Period

__all__ = ["DEFAULT_PERIOD", "Period"]
