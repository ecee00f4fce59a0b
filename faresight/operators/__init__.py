"""DataFrame operators. Each takes and returns DataFrames and works with ``df.transform``.

Only gates (which must raise), vocabularies and model fitting run actions.
"""

# Column names of the fare tables, used as defaults throughout.
KEY_COLUMNS = ("airline", "source", "destination")
FARE_COLUMNS = ("base_fare", "tax_and_surcharge", "total_fare")
TIME_COLUMNS = ("departure_date_and_time", "arrival_date_and_time")
REQUIRED_COLUMNS = ("airline", "source", "destination", "base_fare", "tax_and_surcharge", "total_fare")
# A booking repeats another when these agree; dates and tax are not part of it.
DUPLICATE_KEY = ("airline", "source", "destination", "base_fare", "total_fare")
