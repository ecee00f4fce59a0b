"""Plans that rewrite the whole fact table: new season labels and standard names.

Both publish what they write as one release, so readers switch to it at once
and keep the old tables when a run fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.season import DEFAULT_CALENDAR, NON_PEAK_WITH_OFF_PEAK, Calendar, is_peak, season_of
from faresight.operators.joins import stored_side
from faresight.operators.kpis import season_kpi
from faresight.operators.spelling import standard_names, with_standard_names
from faresight.plans import sql as Q
from faresight.runtime import work_dir
from faresight.sources.releases import publish, read_release
from faresight.sources.tables import FARE_FACTS, read_table


def relabel_seasons(facts: DataFrame, release_dir: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Label all facts by ``calendar`` and replace the fact table and its season KPI together.

    ``facts`` are the current rows, usually those released in ``release_dir``.
    Every row and every other column stays. Returns ``bookings`` per stored and
    new label and peak flag; a second run with the same calendar changes none.
    """
    spark = facts.sparkSession
    season = season_of(F.col("departure_date_and_time"), calendar)
    peak = is_peak(season, NON_PEAK_WITH_OFF_PEAK)
    changes = stored_side(
        facts.select(F.col("season").alias("old_season"), F.col("is_peak_season").alias("old_is_peak"), season.alias("new_season"), peak.alias("new_is_peak"))
        .groupBy("old_season", "old_is_peak", "new_season", "new_is_peak").agg(F.count(F.lit(1)).alias("bookings")))
    relabelled = facts.withColumns({"season": season, "is_peak_season": peak})
    publish(spark, release_dir, {FARE_FACTS: relabelled, "kpi_seasonal_variation": season_kpi(relabelled)})
    return changes


def relabel_fact_seasons(spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR, release_dir: str | None = None) -> DataFrame:
    """Relabel the stored facts after a change of the holiday calendar and report what changed."""
    return relabel_seasons(read_table(spark, data_dir, FARE_FACTS), release_dir or work_dir(spark, "relabelled_facts"), calendar)


RELABEL_FACT_SEASONS_SQL = (
    "SELECT season AS old_season, is_peak_season AS old_is_peak, new_season, new_season <> 'Regular' AND new_season <> 'Unknown' AS new_is_peak, "
    f"count(*) AS bookings FROM (SELECT *, {Q.season('departure_date_and_time')} AS new_season FROM fare_facts) GROUP BY ALL"
)


def standardize_key_names(spark: SparkSession, data_dir: str, release_dir: str | None = None) -> DataFrame:
    """Map every spelling of an airline or airport to one name; store the mapping and the facts under it."""
    target = release_dir or work_dir(spark, "standard_names")
    facts = read_table(spark, data_dir, FARE_FACTS)
    publish(spark, target, {"key_names": standard_names(facts)})
    names = read_release(spark, target, "key_names")
    publish(spark, target, {FARE_FACTS: with_standard_names(facts, names)})
    return names


STANDARDIZE_KEY_NAMES_SQL = f"""
WITH pairs AS (
    SELECT 'airline' AS field, airline AS spelling FROM fare_facts UNION ALL SELECT 'airport', source FROM fare_facts
    UNION ALL SELECT 'airport', destination FROM fare_facts),
counts AS (
    SELECT field, spelling, count(*) AS bookings, lower(regexp_replace({Q.strip('spelling')}, '{Q.WS}+', ' ', 'g')) AS name
    FROM pairs WHERE spelling IS NOT NULL GROUP BY field, spelling)
SELECT field, spelling, first_value(spelling) OVER (PARTITION BY field, name ORDER BY bookings DESC, spelling) AS standard_name, bookings FROM counts
"""
