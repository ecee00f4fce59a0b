"""Fill-in-the-middle training texts, cut exactly between characters.

Each text is cut twice into prefix, middle and suffix, and these are put in an
order that lets a left-to-right model learn to fill the middle. Cuts are drawn
in characters while texts are held as UTF-8 bytes. A sparse index of the
multibyte characters converts one into the other: each entry has a character's
place and the bytes it takes beyond one. Between entries every character is one
byte, so a cut needs one binary search and one addition.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import id_and_text, text_bytes, text_slices
from faresight.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class MultibyteIndex:
    """Places of the multibyte characters in UTF-8 bytes, to convert cuts between characters and bytes."""

    def __init__(self, raw: np.ndarray):
        at = np.flatnonzero(raw >= 0xC0).astype(np.int32)
        lead = raw[at]
        self.excess = np.zeros(len(at) + 1, np.int32)
        np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), out=self.excess[1:])
        self.byte = at
        self.char = at - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """The byte at which each character starts."""
        return chars + self.excess[np.searchsorted(self.char, chars)]

    def to_chars(self, cuts: np.ndarray) -> np.ndarray:
        """The character that starts at each byte, or that the byte lies in."""
        before = np.searchsorted(self.byte, cuts)
        last = self.char[before - 1] if len(self.char) else 0
        return np.maximum(cuts - self.excess[before], np.where(before > 0, last, 0))


def draws(ids: list, seed: int) -> np.ndarray:
    """Four unsigned 32-bit numbers for each id: the start of the SHA-256 of ``seed:id``."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(docs: DataFrame, seed: int = 1, transformed_pct: int = 90, suffix_first_pct: int = 20, cut_by: str = "characters",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and the ``output`` text of every document.

    ``n`` counts the text's characters. Of ``transformed_pct`` percent of the
    texts, ``suffix_first_pct`` percent take the form ``spm``, that is
    ``<S>suffix<P>prefix<M>middle``, and the rest ``psm``, that is
    ``<P>prefix<S>suffix<M>middle``. All others stay as they are (``plain``, no
    counts), and so do empty texts and those that contain one of the marks.
    Cuts and forms depend on the id and ``seed`` alone; rows that share an id
    draw alike, and a null id is drawn as an empty one. With ``cut_by="bytes"``
    cuts are drawn over the bytes and moved back to the start of the character
    they fall in. Null texts count as empty, an empty table gives an empty
    result, and other columns are ignored.
    """
    if cut_by not in ("characters", "bytes"):
        raise ValueError(f"cut_by must be 'characters' or 'bytes', got {cut_by!r}")

    def run(batches):
        for part in text_slices(batches):
            raw, ends = text_bytes(part["text"])
            index, data = MultibyteIndex(raw), raw.tobytes()
            first = index.to_chars(ends)
            n = np.diff(first)
            drawn = draws(part["doc_id"].to_pylist(), seed)
            if cut_by == "characters":
                cuts = first[:-1, None] + np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
            else:
                cuts = index.to_chars(ends[:-1, None] + np.sort(drawn[:, :2] % (np.diff(ends) + 1)[:, None], axis=1))
            at = index.to_bytes(cuts)
            forms, outputs = [], []
            for a, p, m, b, choice, order in zip(ends[:-1].tolist(), *at.T.tolist(), ends[1:].tolist(), *(drawn[:, 2:].T % 100).tolist()):
                text = data[a:b]
                if not text or choice >= transformed_pct or any(mark in text for mark in MARKS):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                head, tail = (MARKS[0] + data[a:p], MARKS[1] + data[m:b])
                forms.append("spm" if order < suffix_first_pct else "psm")
                outputs.append(b"".join((tail, head, MARKS[2], data[p:m]) if order < suffix_first_pct else (head, tail, MARKS[2], data[p:m])))
            plain = np.array([f == "plain" for f in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n, pa.int64()), pa.array(forms, pa.string()), pa.array(cuts[:, 0] - first[:-1], pa.int64(), mask=plain),
                 pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, COLUMNS)


def original_text(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``; a mark occurs only where it was put."""
    opening = F.substring_index(output, MIDDLE, 1)

    def parts(second: str) -> tuple[Column, Column]:
        return F.substring(F.substring_index(opening, second, 1), 4, 2**31 - 1), F.substring_index(opening, second, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    prefix, suffix = parts(SUFFIX)
    late_suffix, late_prefix = parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output)


def transform_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the transformed and of the restored texts of the whole ``documents`` table."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
