"""headway: schedule-adherence analytics on Spark.

Clean raw stop records into a feature table, report delay by time, place
and vehicle, profile and sample the table, fit cross-validated regression
models, turn irregular records into regular series, and score quantile
forecasts, all as Spark DataFrame jobs over the full data.
"""

__version__ = "0.1.0"
