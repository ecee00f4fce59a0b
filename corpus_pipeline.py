"""A text corpus from raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. All but the last
return documents with their columns unchanged, fewer where the stage rejects
some; every stage works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm import decontamination, exact_dedup, language_id, packing, simhash_dedup
from faresight.llm.batches import held_out, materialize
from faresight.sources.tables import read_table


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the documents has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and the name of the column that holds it.

    Ids may be missing or repeated, so stages tell rows apart by where they are
    stored: the file, counted in name order, and the row in it. Every scan finds
    the same numbers, so nothing is copied for them. Documents that aren't read
    from files are written first.
    """
    file, row = _free_name(docs, "file"), _free_name(docs, "row")
    try:
        stored = docs.metadataColumn("_metadata")
        places = docs.select("*", stored["file_path"].alias(file), stored["row_index"].alias(row))
    except AnalysisException:
        return _numbered(materialize(docs, "corpus-documents"))
    names = sorted(r[0] for r in places.select(file).distinct().collect())
    numbers = docs.sparkSession.createDataFrame([(name, i << 40) for i, name in enumerate(names)], f"`{file}` string, first_row long")
    first = _free_name(docs, "first_row")
    places = places.join(F.broadcast(numbers.withColumnRenamed("first_row", first)), file)
    return places.withColumn(row, F.col(first) + F.col(row)).drop(file, first), row


def _texts(rows: DataFrame, row: str) -> DataFrame:
    """The texts with the row number as their id."""
    return rows.select(F.col(row).alias("doc_id"), "text")


def _without(rows: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The documents without the rows whose numbers are the ``doc_id`` of ``dropped``.

    Only those numbers are stored and joined; while they are few, Spark sends
    them to the documents and no text is shuffled.
    """
    return rows.join(materialize(dropped.select(F.col("doc_id").alias(row)), "corpus-dropped"), row, "left_anti").drop(row)


def _all_but_one(rows: DataFrame, row: str, groups: DataFrame, first: Column) -> DataFrame:
    """Of every group of rows, (doc_id, member_of), all but the one whose ``first`` is the least."""
    members = materialize(groups.join(rows.select(F.col(row).alias("doc_id"), F.col("doc_id").alias("id")), "doc_id"), "corpus-groups")
    stays = members.groupBy("member_of").agg(F.min(F.struct(first.alias("first"), F.col("doc_id")))["doc_id"].alias("stays"), F.count("*").alias("size"))
    return members.join(stays.where("size > 1"), "member_of").where("doc_id <> stays")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, for which no language can be told."""
    model = language_id.train(docs.where(~held_out(4, 2)))
    if not model.languages:  # nothing to learn from: every language is unknown, letters or not
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows, row = _numbered(docs)
    return _without(rows, row, language_id.identify(_texts(rows, row), model).where(F.col("lang_pred") == language_id.UNKNOWN))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the newest document, that with the largest id, of every group of equal texts."""
    rows, row = _numbered(docs)
    groups = exact_dedup.exact_duplicates(_texts(rows, row)).where("group_size > 1").select("doc_id", F.col("keep_id").alias("member_of"))
    return _without(rows, row, _all_but_one(rows, row, groups, F.struct(F.col("id").isNull(), -F.col("id"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document, that with the smallest id, of every group linked by similar fingerprints."""
    rows, row = _numbered(docs)
    groups = simhash_dedup.near_duplicates(_texts(rows, row), shingle_words=3, max_bits=3).select("doc_id", F.col("component_id").alias("member_of"))
    return _without(rows, row, _all_but_one(rows, row, groups, F.struct(F.col("id").isNull(), F.col("id"))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth repeats benchmark passages."""
    rows, row = _numbered(docs)
    return _without(rows, row, decontamination.contamination(_texts(rows, row), read_table(spark, data_dir, "benchmark")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packing.pack_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
