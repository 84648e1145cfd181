"""ledgerlint: retail sales analytics and data-quality jobs on Spark.

The library cleans raw invoice lines into a traceable transactions fact that
flags bad rows instead of dropping them, derives product and customer
dimensions and a row-level issue log, computes sales, cancellation and
quality KPIs, validates and reconciles published figures, and attaches metric
evidence to reporting-support tickets.  Every job is a lazy DataFrame
transformation; the fact is written once per input and read back by the
reports.
"""

__version__ = "0.1.0"
