"""Best-fit packing of tokenised documents into sequences of fixed length.

Packing works in bulk: pieces are sorted by length into size classes and
numbered inside each class in parallel, gaps are kept as runs of sequences
with equal free space. One sweep per class, longest first, matches the whole
class with its successor gaps (the smallest that still fit); conflicts are
settled by rank, the n-th piece taking the n-th gap; then the gaps shrink and
the next sweep follows. A sweep handles counts of a class, never single
documents, so its work depends on the sequence length and not on the corpus.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faresight.llm.batches import id_and_text, materialize
from faresight.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
REMEMBERED_CHUNKS = 500_000
WORD_END = "</w>"
PUNCTUATION = ".,;:!?&%$#*|()[]-\"'"
RANK_PARTS = 64

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ChunkTokenizer:
    """Token ids of texts, with the ids of recent white-space-free chunks remembered.

    Fits tokenizers that drop white space, split letters from punctuation and
    mark the end of each word: a text then has the ids of its chunks in a row,
    and a word the same ids with or without punctuation after it. Ids are
    little-endian unsigned 32-bit values.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _learn_each(self, parts: list[str]) -> None:
        for part, coded in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
            self.words[part] = array("I", coded.ids).tobytes()

    def _learn_words(self, words: list[str]) -> None:
        """Encode words of letters together; their ids are told apart by the word ends."""
        coded = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids
        ids = np.array(coded, "<u4")
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(words):  # lower-casing can turn a letter into two signs
            self._learn_each(words)
            return
        body, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self.words[word] = body[start:end]
            start = end

    def _learn(self, chunks: list[bytes]) -> None:
        split = []
        for chunk in chunks:
            text = chunk.decode()
            word = text.rstrip(PUNCTUATION)
            # Lower-casing turns some letters into a letter and a mark, which stays with the punctuation.
            split.append((chunk, word, text[len(word):]) if word.isalpha() and word.lower().isalpha() else (chunk, "", text))
        words = list({w for _, w, _ in split if w and w not in self.words})
        for at in range(0, len(words), 5_000):
            self._learn_words(words[at: at + 5_000])
        self._learn_each(list({rest for _, _, rest in split if rest and rest not in self.words}))
        self.words[""] = b""
        for chunk, word, rest in split:
            self.chunks[chunk] = self.words[word] + self.words[rest]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as bytes."""
        split = [t.split() for t in texts]
        new = {c for chunks in split for c in chunks if c not in self.chunks}
        if len(self.chunks) + len(new) > REMEMBERED_CHUNKS:
            self.chunks.clear()
            new = {c for chunks in split for c in chunks}
        if len(self.words) > REMEMBERED_CHUNKS:
            self.words.clear()
        self._learn(list(new))
        find = self.chunks.__getitem__
        return [b"".join(map(find, chunks)) for chunks in split]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> ChunkTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document: its ids and an end id, cut only where longer than a sequence."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * sequence_tokens

    def run(batches):
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                rows = [
                    (doc_id, at // width, at // 4, len(ids[at: at + width]) // 4, zlib.crc32(ids[at: at + width]))
                    for doc_id, body in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"].cast(pa.binary()).to_pylist()))
                    for ids in (body + end,) for at in range(0, len(ids), width)
                ]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of every length go: runs (length, first rank, count, first sequence, offset).

    Takes lengths from longest to shortest. Each sweep gives pieces of one
    length to the fullest sequences that still have room for them, and opens
    new ones only when none has.
    """
    gaps: dict[int, deque] = {size: deque() for size in range(capacity + 1)}
    open_sizes = 0  # bit g is set while some sequence has exactly g free places
    sequences, runs = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = open_sizes >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                first, count = gaps[gap].popleft()
            else:
                gap, first = capacity, sequences
                count = max(1, left // (capacity // length))
                sequences += count
            each = min(gap // length, left)
            used = min(count, left // each)
            if used < count:
                gaps[gap].appendleft((first + used, count - used))
            if not gaps[gap]:
                open_sizes &= ~(1 << gap)
            for slot in range(each):
                runs.append((length, rank, used, first, capacity - gap + slot * length))
                rank += used
            left -= used * each
            rest = gap - each * length
            if rest:
                gaps[rest].append((first, used))
                open_sizes |= 1 << rest
    return runs


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without bringing a length into one task."""
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS))
    parted = pieces.withColumn("part", part)
    before = parted.groupBy("length", "part").count().select(
        "length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    inner = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    return parted.withColumn("inner", inner).join(F.broadcast(before), ["length", "part"]).withColumn(
        "rank", F.col("before") + F.col("inner")).drop("part", "before", "inner")


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``sequence_tokens`` tokens."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(best_fit(counts, sequence_tokens), np.int64).reshape(-1, 5)
    shift = np.int64(1 << 48)
    keys = runs[:, 0] * shift + runs[:, 1]
    order = np.argsort(keys)
    placed = pieces.sparkSession.sparkContext.broadcast((keys[order], runs[order]))

    def run(batches):
        keys, runs = placed.value
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy() * shift + rank, "right") - 1
            sequence = runs[at, 3] + rank - runs[at, 1]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(sequence), pa.array(runs[at, 4])], [*kept, "sequence_id", "offset"])

    return ranked_by_length(pieces).select(*pieces.columns, "rank").mapInArrow(run, PIECES + ", sequence_id long, offset long")


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
               end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents: one row per piece with its sequence and place.

    Every document ends in ``end_id``; a null or empty text is that id alone.
    Only documents longer than a sequence are cut. Repeated rows are packed
    once each, an empty table gives an empty result, other columns are ignored.
    The default tokenizer file lies in the folder of the TOKENIZER_DIR setting.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = materialize(token_pieces(docs, path, sequence_tokens, end_id, id_col, text_col), "token-pieces")
    return pack(pieces, sequence_tokens)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4096 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"))
