"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a thin
query of ``(spark, data_dir)`` over the ``documents``, ``pages``, ``benchmark``
and ``labels`` tables. Text work runs in Arrow batches inside Spark tasks;
grouping, joining and counting are Spark shuffles.
"""
