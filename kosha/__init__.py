"""kosha: fund and company analytics on Spark DataFrames.

The package turns raw mutual-fund and listed-company tables into cleaned
tables, risk and return metrics, investor analytics, financial ratios,
screens and peer rankings.  Every operator is a function from DataFrames to
a DataFrame built from Spark SQL expressions, joins, aggregates and windows,
so the same code runs on a laptop and on a cluster.

Layout:

* ``kosha.functions``  column expressions (rounding, ratios, key parsing)
* ``kosha.sources``    table schemas, readers and writers
* ``kosha.operators``  domain operators (cleaning, risk, investors, ...)
* ``kosha.plans``      whole jobs that read a table folder and run operators
* ``kosha.streaming``  the stateless cleaners applied to streaming sources
"""

__version__ = "0.1.0"
