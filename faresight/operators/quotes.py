"""A model that quotes a total fare from trip details, before base fare and tax are known.

The logarithm of the fare is a sum of effects: of the airline, both airports,
the route, the cabin, the stops, the season and the days left to departure.
Names count in any case and spacing. A value never seen in training has no
effect, so every trip gets a quote. The encoding is part of the saved model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators.model import TARGET, complete_cases, split

TRIP_DETAILS = ("travel_class", "stopovers", "days_before_departure")
CATEGORIES = ("airline", "source", "destination", "travel_class", "stopovers")
# Keeps the effects of rare values small.
REGULARIZATION = 1e-4


def quotable_cases(facts: DataFrame) -> DataFrame:
    """Complete fact rows that have all trip details too."""
    return complete_cases(facts).dropna(subset=list(TRIP_DETAILS))


def fit_quote_model(complete: DataFrame) -> PipelineModel:
    """Fit on the training side of :func:`quotable_cases`; the model adds ``prediction`` to trips."""
    names = {c: f"concat('v_', lower(trim(coalesce(`{c}`, ''))))" for c in CATEGORIES}
    names["route"] = f"concat({names['source']}, '>', {names['destination']})"
    prepare = SQLTransformer(statement="SELECT *, " + ", ".join(f"{rule} AS `{c}__name`" for c, rule in names.items())
                             + ", double(coalesce(is_peak_season, false)) AS peak__number, ln(1 + greatest(coalesce(days_before_departure, 0), 0)) AS days__number FROM __THIS__")
    index = StringIndexer(inputCols=[f"{c}__name" for c in names], outputCols=[f"{c}__index" for c in names], handleInvalid="keep")
    encode = OneHotEncoder(inputCols=[f"{c}__index" for c in names], outputCols=[f"{c}__flags" for c in names], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*(f"{c}__flags" for c in names), "peak__number", "days__number"], outputCol="trip__features")
    effects = LinearRegression(featuresCol="trip__features", labelCol="log_fare", predictionCol="log_quote", regParam=REGULARIZATION)
    quote = SQLTransformer(statement="SELECT *, exp(log_quote) - 1 AS prediction FROM __THIS__")
    train, _ = split(complete)
    return Pipeline(stages=[prepare, index, encode, assemble, effects, quote]).fit(train.withColumn("log_fare", F.log1p(TARGET)))
