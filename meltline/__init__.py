"""meltline: point-in-time feature engineering and outcome models for batch-process plant data on Spark.

A heat is one batch of steel. Every plant table carries the heat number; the jobs keep only the events
recorded before each heat's end, reduce them to one feature row per heat, and fit two-target regressors
on the resulting matrix.
"""

__all__ = ["config", "schemas"]
