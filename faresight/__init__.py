"""faresight: fare analytics on Spark.

Loads raw flight-fare bookings, cleans them into a typed staging table,
scores and gates their quality, builds a season-labelled fact table,
computes airline, season and route KPIs and trains a fare model with
MLlib. Every step is a DataFrame operator; the jobs in
:mod:`faresight.plans` compose them into batch and streaming runs.
"""

__version__ = "0.1.0"
