"""tillroll: sales-by-state rollups and reports on Apache Spark.

Customer records carry an address whose last two characters are the state;
sales carry Unix seconds, a customer id and a signed whole amount. The
library assigns every sale its customer's state, totals sales by state at
five time grains (hour, day, month, year, all time), and renders or writes a
sorted ``#``-delimited text report. It reads typed tables or raw text lines,
strictly or with a quarantine for bad input, in batch or as a stream.

Everything is a ``DataFrame -> DataFrame`` function built from Spark's
built-in operators, so Catalyst plans the whole job and no data row passes
through Python.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
