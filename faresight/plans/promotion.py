"""Retraining that never makes the saved fare model worse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import model as M
from faresight.runtime import as_of_text, path_exists, work_dir
from faresight.sources.sinks import replace_folder
from faresight.sources.tables import FARE_FACTS, read_table

RECENT_DAYS = 90
ERRORS = "saved_mae double, new_mae double, baseline_mae double"


def processed_before(cutoff: str | _dt.datetime):
    """Whether a fact row was processed before ``cutoff``."""
    return F.col("processed_at") < F.lit(as_of_text(cutoff)).cast("timestamp_ntz")


def promote_if_better(facts: DataFrame, model_path: str, cutoff: str | _dt.datetime) -> DataFrame:
    """Fit a new fare model on all facts and save it only if it predicts recent fares at least as well.

    The model saved at ``model_path``, if there is one, and the new one predict
    the held-out rows processed at or after ``cutoff``. The new model takes the
    saved one's place, or the empty one, if its mean absolute error is no larger;
    the old model stays readable until then. Without such rows, or without any
    training row, nothing is saved.

    Returns one row: ``new_train_rows``, ``judged_rows``, the errors ``saved_mae``,
    ``new_mae`` and ``baseline_mae`` (of predicting the training mean), ``promoted``.
    """
    spark = facts.sparkSession
    complete = M.complete_cases(facts)
    train, held_out = M.split(complete)
    judged = held_out.where(~processed_before(cutoff)).select(*M.MODEL_INPUTS)
    rows, mean = train.agg(F.count(F.lit(1)), F.avg(M.TARGET)).first()
    judged_rows = judged.count()
    saved_mae = new_mae = baseline_mae = None
    promoted = False
    if judged_rows:
        if path_exists(spark, model_path):
            saved_mae = _error(M.load_model(model_path), judged)
        if rows:
            new = M.fit_fare_model(complete)
            new_mae = _error(new, judged)
            baseline_mae = judged.agg(F.avg(F.abs(F.col(M.TARGET) - F.lit(mean)))).first()[0]
            promoted = saved_mae is None or new_mae <= saved_mae
    if promoted:
        replace_folder(spark, model_path, lambda target: M.save_model(new, target))
    return spark.createDataFrame([(rows, judged_rows, saved_mae, new_mae, baseline_mae, promoted)],
                                 f"new_train_rows bigint, judged_rows bigint, {ERRORS}, promoted boolean")


def _error(model, judged: DataFrame) -> float:
    return M.predict(model, judged).agg(M.mean_absolute_error()).first()[0]


def promote_better_fare_model(spark: SparkSession, data_dir: str, cutoff: str | _dt.datetime | None = None,
                              model_path: str | None = None) -> DataFrame:
    """Save a fare model fitted on the facts processed before ``cutoff``, then let one fitted on all facts compete with it.

    By default the cutoff lies 90 days before the latest processing time.
    """
    facts = read_table(spark, data_dir, FARE_FACTS)
    model_path = model_path or work_dir(spark, "fare_model")
    if cutoff is None:
        latest = facts.agg(F.max("processed_at")).first()[0]
        cutoff = latest - _dt.timedelta(days=RECENT_DAYS) if latest else _dt.datetime.min
    older = M.complete_cases(facts).where(processed_before(cutoff))
    saved_rows = M.split(older)[0].count()
    if saved_rows:
        M.save_model(M.fit_fare_model(older), model_path)
    verdict = promote_if_better(facts, model_path, cutoff)
    return verdict.select(F.lit(saved_rows).cast("bigint").alias("saved_train_rows"), *verdict.columns)
