"""One standard spelling for every airline and airport name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.text import WHITESPACE_CLASS, strip_space

# Kinds of names, and the columns that hold them.
NAME_FIELDS = {"airline": ("airline",), "airport": ("source", "destination")}


def same_name(c: Column) -> Column:
    """What spellings of one name have in common: no outer white space, single inner spaces, lower case."""
    return F.lower(F.regexp_replace(strip_space(c), WHITESPACE_CLASS + "+", " "))


def standard_names(facts: DataFrame, fields: Mapping[str, Sequence[str]] = NAME_FIELDS) -> DataFrame:
    """Per field and exact spelling: ``standard_name`` and ``bookings``.

    The standard is the name's most frequent spelling, the smallest by code
    point of equals, and maps to itself. A row counts once for each column of
    its field; null values have no spelling.
    """
    pairs = F.array(*[F.struct(F.lit(field).alias("field"), F.col(c).alias("spelling")) for field, columns in fields.items() for c in columns])
    counts = (
        facts.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("spelling").isNotNull())
        .groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("bookings")).withColumn("name", same_name(F.col("spelling")))
    )
    chosen = counts.groupBy("field", "name").agg(F.min(F.struct(-F.col("bookings"), F.col("spelling")))["spelling"].alias("standard_name"))
    return counts.join(chosen, ["field", "name"]).select("field", "spelling", "standard_name", "bookings")


def with_standard_names(facts: DataFrame, names: DataFrame, fields: Mapping[str, Sequence[str]] = NAME_FIELDS) -> DataFrame:
    """``facts`` with every name in its standard spelling; names not in the mapping stay.

    Only spellings that change are joined.
    """
    changed = names.where(F.col("spelling") != F.col("standard_name"))
    result = facts
    for field, columns in fields.items():
        for c in columns:
            side = changed.where(F.col("field") == field).select(F.col("spelling").alias(c), F.col("standard_name").alias("_standard"))
            result = result.join(side, c, "left").withColumn(c, F.coalesce("_standard", F.col(c))).drop("_standard")
    return result.select(*facts.columns)
