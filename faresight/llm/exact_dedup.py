"""Exact duplicate removal with a cuckoo-filter index of live digests.

Every text is reduced to the SHA-256 digest of its lower-cased bytes. Equal
digests meet in one bucket of the shuffle, where a cuckoo filter answers
whether a digest is already live; a hit is verified against the full digest
kept beside its tag.
"""

from __future__ import annotations

import hashlib
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import id_and_text, materialize
from faresight.sources.tables import read_table

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """A cuckoo filter over byte keys that also keeps each key and a value.

    Two candidate buckets of four 16-bit tags answer most lookups; the stored
    key settles every hit, so answers are exact. When an insertion finds no
    room, the table doubles and all entries are placed again from their keys.
    """

    def __init__(self, buckets: int = 256):
        self.size = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = array("H", bytes(2 * SLOTS * buckets))
        self.entries: list[tuple[bytes, object] | None] = [None] * (SLOTS * buckets)

    def _home(self, key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[:2], "little") or 1, int.from_bytes(key[2:10], "little") & self.mask

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self.mask)

    def _find(self, key: bytes) -> int:
        tag, bucket = self._home(key)
        for b in (bucket, self._other(bucket, tag)):
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                if self.tags[slot] == tag and self.entries[slot][0] == key:
                    return slot
        return -1

    def get(self, key: bytes):
        """The value stored with a live key, or None."""
        slot = self._find(key)
        return self.entries[slot][1] if slot >= 0 else None

    def delete(self, key: bytes) -> bool:
        """Remove a live key; False when it is not live."""
        slot = self._find(key)
        if slot < 0:
            return False
        self.tags[slot], self.entries[slot] = 0, None
        self.size -= 1
        return True

    def insert(self, key: bytes, value) -> None:
        """Make a key live, replacing the value it may have."""
        slot = self._find(key)
        if slot >= 0:
            self.entries[slot] = (key, value)
            return
        self.size += 1
        entry = self._place((key, value))
        while entry is not None:
            entry = self._grow(entry)

    def _place(self, entry):
        """Store an entry, moving others to their second bucket; an entry left over is returned."""
        tag, bucket = self._home(entry[0])
        for move in range(MAX_MOVES):
            for b in (bucket, self._other(bucket, tag)):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.entries[slot] = tag, entry
                        return None
            slot = self._other(bucket, tag) * SLOTS + move % SLOTS
            moved_tag, moved = self.tags[slot], self.entries[slot]
            self.tags[slot], self.entries[slot] = tag, entry
            tag, entry, bucket = moved_tag, moved, slot // SLOTS
        return entry

    def _grow(self, entry):
        """Double the table from the stored keys; the entry that then finds no room is returned."""
        waiting = [e for e in self.entries if e is not None] + [entry]
        buckets = 2 * (self.mask + 1)
        while True:
            self._clear(buckets)
            if all(self._place(e) is None for e in waiting):
                return None
            buckets *= 2

    def items(self):
        """Every live key with its value."""
        return (e for e in self.entries if e is not None)


def _digests(batches):
    for batch in batches:
        digests = [hashlib.sha256(t.as_py().lower()).digest() for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(digests, pa.binary())], ["doc_id", "digest"])


def _join_copies(index: CuckooIndex, digest: bytes, keep_id, copies: int) -> None:
    """Add copies of a text; a newer row takes the place of the live one."""
    live = index.get(digest)
    if live is None:
        index.insert(digest, (keep_id, copies))
        return
    newest = max((i for i in (live[0], keep_id) if i is not None), default=None)
    if newest != live[0]:
        index.delete(digest)
    if live[1] + copies:
        index.insert(digest, (newest, live[1] + copies))
    else:
        index.delete(digest)


def _emit(index: CuckooIndex):
    rows = [e for e in index.items() if e[1][1] > 0]
    for at in range(0, len(rows), 50_000):
        part = rows[at: at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in part], pa.binary()), pa.array([v[0] for _, v in part], pa.int64()),
             pa.array([v[1] for _, v in part], pa.int64())], ["digest", "keep_id", "group_size"])


def _index_rows(batches):
    index = CuckooIndex()
    for batch in batches:
        for digest, keep_id, copies in zip(*(batch[c].to_pylist() for c in ("digest", "keep_id", "group_size"))):
            _join_copies(index, digest, keep_id, copies)
    yield from _emit(index)


GROUPS = "digest binary, keep_id long, group_size long"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each text with A-Z lower-cased; null counts as empty."""
    return id_and_text(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _digests, "doc_id long, digest binary")


def live_groups(changes: DataFrame) -> DataFrame:
    """One row per live digest from rows of (digest, keep_id, group_size).

    Rows may come from a stored index, from new documents, or with a negative
    ``group_size`` from withdrawn ones; a digest whose sizes sum to zero is
    deleted. Withdrawals must come with their earlier insertions
    merged, as in a stored index, and leave ``keep_id`` as it was.
    """
    merged = changes.groupBy("digest", F.pmod(F.hash("keep_id"), F.lit(16)).alias("part")).agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return merged.select("digest", "keep_id", "group_size").repartition("digest").mapInArrow(_index_rows, GROUPS)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The row with the largest id stays; a null id never wins over
    another. Rows repeated with the id that stays are all marked kept. An
    empty table gives an empty result; other columns are ignored.
    """
    digests = materialize(text_digests(docs, id_col, text_col), "text-digests")
    groups = live_groups(digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
