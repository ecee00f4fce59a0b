"""Plans around the total-fare model: inputs, split, fit, scoring and errors."""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import KEY_COLUMNS
from faresight.operators import model as M
from faresight.operators.enrich import with_peak_flag, with_season
from faresight.runtime import work_dir
from faresight.sources.tables import FARE_FACTS, FARE_STAGING, read_table, table_path

SPLIT_COLUMNS = (*KEY_COLUMNS, *M.NUMERIC_FEATURES, M.PEAK_FEATURE, M.TARGET)

_fits: dict[tuple, PipelineModel] = {}
_fits_lock = threading.Lock()


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.complete_cases(read_table(spark, data_dir, FARE_FACTS))


def _snapshot(spark: SparkSession, path: str) -> tuple:
    """Files, sizes and modification times of a table: changes whenever its data does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    it = fs.listFiles(hpath, True)
    files = []
    while it.hasNext():
        st = it.next()
        files.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(files))


def fitted_fare_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The fare model fitted on the fact table of ``data_dir``.

    One fit serves every plan of this process that asks for the same table
    snapshot; a changed table (other files, sizes or times) is fitted anew.
    """
    path = table_path(data_dir, FARE_FACTS)
    key = (spark.sparkContext.applicationId, path, _snapshot(spark, path))
    with _fits_lock:
        model = _fits.get(key)
        if model is None:
            model = M.fit_fare_model(_complete(spark, data_dir))
            _fits.clear()
            _fits[key] = model
    return model


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with every model input and the target present."""
    return _complete(spark, data_dir)


COMPLETE_CASES_SQL = (
    "SELECT * FROM fare_facts WHERE airline IS NOT NULL AND source IS NOT NULL AND destination IS NOT NULL "
    "AND base_fare IS NOT NULL AND NOT isnan(base_fare) AND tax_and_surcharge IS NOT NULL AND NOT isnan(tax_and_surcharge) "
    "AND is_peak_season IS NOT NULL AND total_fare IS NOT NULL AND NOT isnan(total_fare)"
)


def one_hot_encode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category vocabulary and indicator names of the three keys, first value dropped."""
    return M.key_vocabulary(_complete(spark, data_dir))


ONE_HOT_ENCODE_KEYS_SQL = (
    "SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS position, "
    "CASE WHEN row_number() OVER (PARTITION BY column_name ORDER BY value) > 1 THEN column_name || '_' || value END "
    "AS indicator, rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{k}' AS column_name, {k} AS value, count(*) AS rows FROM ({COMPLETE_CASES_SQL}) GROUP BY {k}"
        for k in KEY_COLUMNS
    )
    + ")"
)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete fact row as a numeric feature array and its total-fare label."""
    complete = _complete(spark, data_dir)
    return M.features_as_array(M.assemble(M.fit_encoding(complete), complete))


def hash_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete fact rows with their side, 'train' or 'test', by the seeded content hash."""
    return M.with_split_side(_complete(spark, data_dir).select(*SPLIT_COLUMNS))


def _bucket_sql() -> str:
    text = ("'42|' || airline || '|' || source || '|' || destination || '|' || "
            "CAST(CAST(base_fare AS DECIMAL(18,2)) AS VARCHAR) || '|' || CAST(CAST(tax_and_surcharge AS DECIMAL(18,2)) AS VARCHAR)")
    return f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT) % 100)"


HASH_TRAIN_TEST_SPLIT_SQL = (
    f"SELECT {', '.join(SPLIT_COLUMNS)}, CASE WHEN {_bucket_sql()} < 20 THEN 'test' ELSE 'train' END AS side "
    f"FROM ({COMPLETE_CASES_SQL})"
)


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return M.split(_complete(spark, data_dir).select(*SPLIT_COLUMNS))


def holdout_mae_fixed_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the rule 'total equals base plus tax', a check of the metric."""
    _, test = _sides(spark, data_dir)
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("total_fare") - (F.col("base_fare") + F.col("tax_and_surcharge")))).alias("mae"),
    )


HOLDOUT_MAE_FIXED_PREDICTOR_SQL = (
    "SELECT count(*) AS test_rows, avg(abs(total_fare - (base_fare + tax_and_surcharge))) AS mae "
    f"FROM ({HASH_TRAIN_TEST_SPLIT_SQL}) WHERE side = 'test'"
)


def _train_mean(train: DataFrame) -> float | None:
    """Mean training total fare: a one-row aggregate brought to the driver as a scalar."""
    return train.agg(F.avg(M.TARGET)).first()[0]


def mean_predictor_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of predicting the training mean total fare."""
    train, test = _sides(spark, data_dir)
    mean = _train_mean(train)
    return test.agg(
        F.lit(mean).cast("double").alias("train_mean"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col(M.TARGET) - F.lit(mean))).alias("mae"),
    )


MEAN_PREDICTOR_MAE_SQL = (
    f"WITH s AS ({HASH_TRAIN_TEST_SPLIT_SQL}), m AS (SELECT avg(total_fare) AS train_mean FROM s WHERE side = 'train') "
    "SELECT m.train_mean, count(*) AS test_rows, avg(abs(s.total_fare - m.train_mean)) AS mae FROM s, m "
    "WHERE s.side = 'test' GROUP BY m.train_mean"
)


def fit_fare_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest: tree count, training rows, feature count and training error."""
    model = M.fit_fare_model(_complete(spark, data_dir))
    train, _ = _sides(spark, data_dir)
    forest = M.forest_of(model)
    scored = M.predict(model, train)
    return scored.agg(
        F.lit(forest.getNumTrees).cast("int").alias("num_trees"),
        F.count(F.lit(1)).alias("train_rows"),
        F.lit(M.feature_count(model)).cast("int").alias("feature_count"),
        M.mean_absolute_error().alias("training_mae"),
    )


def predict_holdout_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out fact rows with the forest's predicted total fare."""
    model = fitted_fare_model(spark, data_dir)
    _, test = _sides(spark, data_dir)
    return M.predict(model, test).select(*SPLIT_COLUMNS, "prediction")


def model_mae_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out forest error per airline, next to the training-mean baseline."""
    model = fitted_fare_model(spark, data_dir)
    train, test = _sides(spark, data_dir)
    mean = _train_mean(train)
    scored = M.predict(model, test)
    return scored.groupBy("airline").agg(
        F.count(F.lit(1)).alias("test_rows"),
        M.mean_absolute_error().alias("mae"),
        F.avg(F.abs(F.col(M.TARGET) - F.lit(mean))).alias("baseline_mae"),
    )


def save_and_reload_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the model with its encoding, load it back and compare both predictions on held-out rows."""
    model = fitted_fare_model(spark, data_dir)
    path = model_path or work_dir(spark, "fare_model")
    M.save_model(model, path)
    loaded = M.load_model(path)
    _, test = _sides(spark, data_dir)
    first = M.predict(model, test).select(*SPLIT_COLUMNS, F.col("prediction").alias("saved_prediction"))
    both = M.predict(loaded, first)
    return both.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.coalesce(F.max(F.abs(F.col("prediction") - F.col("saved_prediction"))), F.lit(0.0)).alias("max_abs_diff"),
    )


def score_bookings(model: PipelineModel, staged: DataFrame) -> DataFrame:
    """Predict total fares for staged bookings with base and tax present.

    The peak flag is derived from the departure date by the season calendar;
    unseen and blank key values score with all their indicators at zero.
    """
    scorable = staged.where(
        F.col("base_fare").isNotNull() & ~F.isnan("base_fare")
        & F.col("tax_and_surcharge").isNotNull() & ~F.isnan("tax_and_surcharge")
    )
    flagged = with_peak_flag(with_season(scorable.select(*KEY_COLUMNS, *M.NUMERIC_FEATURES, "departure_date_and_time")))
    scored = M.predict(model, flagged.withColumn(M.TARGET, F.lit(None).cast("double")))
    return scored.select(*KEY_COLUMNS, *M.NUMERIC_FEATURES, M.PEAK_FEATURE, F.col("prediction").alias("predicted_total"))


def score_staged_bookings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict total fares for the staged bookings with the saved fare model."""
    path = model_path or work_dir(spark, "fare_model")
    M.save_model(fitted_fare_model(spark, data_dir), path)
    return score_bookings(M.load_model(path), read_table(spark, data_dir, FARE_STAGING))
