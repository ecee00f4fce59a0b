"""Language-model scoring with a hashed, class-factored maximum-entropy model.

Every word belongs to a group, and every group to a class. The most frequent
words of a group are told apart, the others form its rest. The probability of
a token is P(class | context) * P(group | class, context) * P(word | group,
context), and for words of the rest also their share of it by smoothed counts.
All three factors are softmax models over hashed features of the words before
the token: the last word, the last two words, their groups and a skip feature.
The weights are trained by gradient updates in all tasks at once and averaged
by use. Texts are dealt to tasks by their content into a number of parts that
follows from the number of tokens, so the same rows give the same scores
however they are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import (
    BYTE_CODES, LOWER, held_out, id_and_text, materialize, mix, span_hashes, text_bytes, text_slices, word_spans,
)
from faresight.sources.tables import read_table

ADDED = 0.1
# A class has WIDTH groups, and a group WIDTH - 1 frequent words and a rest: a leaf is one of these.
WIDTH = 16
GROUPS = WIDTH * WIDTH
LEAVES = GROUPS * WIDTH
GROUP_SHIFT = np.uint64(56)
ROW_BITS = 15
ROWS = 1 << ROW_BITS
# The features (see context_rows) that predict the class, the group and the word.
LEVEL_FEATURES = ((0, 1, 2, 3), (0, 1, 2, 3), (0, 1, 3))
LEVELS = len(LEVEL_FEATURES)
# Mass of a leaf that no word has, small enough not to matter.
NO_MASS = 1e-6
STEP_TOKENS = 65536
RATE = 0.3
CHUNK_ROWS = 128
FREQUENT_WORDS = 1_000_000
COUNT_TOKENS = 4_000_000
PART_TOKENS = 4_000_000

END_CODE = np.uint64(0x2545F4914F6CDD1D)
START_CODE = np.uint64(0x1B873593CC9E2D51)


def token_codes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code of every token, an end token closing each text, and where each text's tokens start.

    The upper eight bits are the token's group: short words are grouped by their
    hash, longer ones by their last two bytes; the rest is a hash of the word.
    """
    raw = LOWER[raw]
    starts, stops, limits = word_spans(raw, ends)
    hashes = span_hashes(BYTE_CODES[raw], starts, stops)
    tail = (raw[stops - 1].astype(np.uint64) << np.uint64(8)) | raw[np.maximum(stops - 2, 0)]
    group = np.where(stops - starts > 3, mix(tail + np.uint64(1)), hashes) % np.uint64(GROUPS)
    codes = np.full(len(starts) + len(ends) - 1, END_CODE, np.uint64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(limits))
    codes[np.arange(len(starts)) + text] = (group << GROUP_SHIFT) | (hashes >> np.uint64(8))
    return codes, limits + np.arange(len(ends))


def context_rows(codes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Four hashed feature rows per token: the previous word, its group, (a skip) the group before that, and the last two words."""
    before = np.r_[START_CODE, codes[:-1]]
    skipped = np.r_[START_CODE, START_CODE, codes[:-2]][: len(codes)]
    first = limits[:-1]
    before[first], skipped[first] = START_CODE, START_CODE
    second = first + 1
    skipped[second[second < limits[1:]]] = START_CODE
    near, far = before >> GROUP_SHIFT, skipped >> GROUP_SHIFT
    salted = (before, near + np.uint64(1 << 20), far + np.uint64(1 << 21), before ^ mix(skipped))
    return np.stack([(mix(x) >> np.uint64(64 - ROW_BITS)).astype(np.uint16) for x in salted])


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    np.clip(scores, -40, 40, out=scores)
    scores -= np.log(np.einsum("ij->i", np.exp(scores)))[:, None]
    return scores


class ContextModel:
    """Softmax weights by hashed feature row of classes, of groups within a class, and of words within a group.

    ``words`` are the codes of all words told apart, ascending, with the leaf of
    each; ``masses`` holds the smoothed count of every leaf.
    """

    def __init__(self, words: np.ndarray, leaves: np.ndarray, masses: np.ndarray):
        self.words, self.leaves, self.log_masses, self.biases = words, leaves, np.log10(masses), []
        for level in range(LEVELS):
            choices = masses.reshape(WIDTH ** level, WIDTH, -1).sum(axis=2)
            self.biases.append(np.log(choices / choices.sum(axis=1, keepdims=True)).astype(np.float32))
        self.weights = np.zeros((LEVELS * ROWS, WIDTH), np.float32)

    def leaves_of(self, codes: np.ndarray) -> np.ndarray:
        """The leaf of every token: its own, or the rest of its group."""
        rest = (codes >> GROUP_SHIFT).astype(np.int64) * WIDTH
        if not len(self.words):
            return rest
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[at] == codes, self.leaves[at], rest)

    def _factors(self, rows: np.ndarray, leaves: np.ndarray):
        """Per level: log probabilities of all choices, the one taken, and the weight rows used within the level."""
        for level, features in enumerate(LEVEL_FEATURES):
            taken = leaves // WIDTH ** (LEVELS - 1 - level)
            node, choice = taken // WIDTH, taken % WIDTH
            salt = node * 1103 & (ROWS - 1)
            used = [rows[k] ^ salt for k in features]
            weights = self.weights[level * ROWS: (level + 1) * ROWS]
            scores = self.biases[level][node]
            for row in used:
                scores += weights.take(row, axis=0)
            yield _log_softmax(scores), choice, used

    def log_probabilities(self, rows: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Natural log of P(leaf | context) for every token."""
        out = np.zeros(len(leaves))
        for at in range(0, len(leaves), STEP_TOKENS):
            part = slice(at, at + STEP_TOKENS)
            for scores, choice, _ in self._factors(rows[:, part], leaves[part]):
                out[part] += scores[np.arange(len(choice)), choice]
        return out

    def update(self, rows: np.ndarray, leaves: np.ndarray, seen: np.ndarray) -> None:
        """One gradient step per block of tokens; ``seen`` counts how often each row was used."""
        for at in range(0, len(leaves), STEP_TOKENS):
            part = slice(at, at + STEP_TOKENS)
            for level, (scores, choice, used) in enumerate(self._factors(rows[:, part], leaves[part])):
                np.exp(scores, out=scores)
                scores[np.arange(len(choice)), choice] -= 1
                # One choice at a time, so that the sums of all rows stay in the processor's cache.
                error = np.ascontiguousarray(scores.T, np.float64)
                row = np.concatenate(used).astype(np.int64)
                own = slice(level * ROWS, (level + 1) * ROWS)
                seen[own] += np.bincount(row, minlength=ROWS)
                total = np.stack([np.bincount(row, np.tile(e, len(used)), ROWS) for e in error], axis=1)
                self.weights[own] -= RATE * total / np.sqrt(np.maximum(seen[own], 1))[:, None]


def context_model(frequent: pd.DataFrame, masses: np.ndarray) -> ContextModel:
    """An untrained model that tells the most frequent words of each group apart.

    ``frequent`` has the code and count ``n`` of words, ``masses`` the smoothed count of every group.
    """
    words = frequent.assign(code=frequent["code"].to_numpy(np.int64).view(np.uint64)).sort_values(["n", "code"], ascending=[False, True])
    group = (words["code"].to_numpy(np.uint64) >> GROUP_SHIFT).astype(np.int64)
    place = words.groupby(group).cumcount().to_numpy() + 1
    chosen = place < WIDTH
    leaves, counts = (group * WIDTH + place)[chosen], words["n"].to_numpy(np.float64)[chosen] + ADDED
    by_leaf = np.full(LEAVES, NO_MASS)
    by_leaf[leaves] = counts
    by_leaf[::WIDTH] = np.maximum(masses - np.bincount(leaves // WIDTH, counts, GROUPS), ADDED)
    codes = words["code"].to_numpy(np.uint64)[chosen]
    order = np.argsort(codes)
    return ContextModel(codes[order], leaves[order], by_leaf)


def _coded(batches, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in text_slices(batches, column):
        yield batch, *token_codes(*text_bytes(batch[column]))


def token_counts(training: DataFrame) -> DataFrame:
    """How often each token code occurs in all texts: (code, n)."""

    def emit(held: list[np.ndarray]):
        codes, n = np.unique(np.concatenate(held), return_counts=True)
        for at in range(0, len(codes), 200_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[at: at + 200_000].view(np.int64)), pa.array(n[at: at + 200_000])], ["code", "n"])

    def run(batches):
        held, size = [], 0
        for _, codes, _ in _coded(batches):
            held.append(codes)
            size += len(codes)
            if size >= COUNT_TOKENS:
                yield from emit(held)
                held, size = [], 0
        if held:
            yield from emit(held)

    return training.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def train_context(training: DataFrame, untrained: ContextModel, parts: int) -> ContextModel:
    """Fit the softmax weights: every part takes gradient steps over its texts, rows are averaged by use."""
    start = training.sparkSession.sparkContext.broadcast(untrained)
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
    # More tasks than parts, so that few parts share one; a task trains its parts one after the other.
    dealt = training.withColumn("part", part).repartition(4 * parts, "part").sortWithinPartitions("part", "doc_id", "text")

    def by_part(batches):
        """Each batch, cut where the next part begins, with the number of the part."""
        for batch in batches:
            ids = batch["part"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
            for at, end in zip(cuts, cuts[1:]):
                if end > at:
                    yield int(ids[at]), batch.slice(at, end - at)

    def run(batches):
        model = start.value
        for part, pieces in groupby(by_part(batches), key=itemgetter(0)):
            model.weights, seen = np.zeros_like(model.weights), np.zeros(LEVELS * ROWS, np.int64)
            for _, codes, limits in _coded(piece for _, piece in pieces):
                model.update(context_rows(codes, limits), model.leaves_of(codes), seen)
            rows = range(0, len(seen), CHUNK_ROWS)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r // CHUNK_ROWS for r in rows], pa.int32()), pa.array([part] * len(rows), pa.int32()),
                 pa.array([model.weights[r: r + CHUNK_ROWS].tobytes() for r in rows], pa.binary()),
                 pa.array([seen[r: r + CHUNK_ROWS].tobytes() for r in rows], pa.binary())], ["chunk", "part", "weights", "seen"])

    def average(chunk: pd.DataFrame) -> pd.DataFrame:
        total, used = np.zeros((CHUNK_ROWS, WIDTH)), np.zeros((CHUNK_ROWS, 1))
        chunk = chunk.sort_values("part")  # sums of fractions depend on their order
        for weights, seen in zip(chunk["weights"], chunk["seen"]):
            n = np.frombuffer(seen, np.int64)[:, None]
            total += n * np.frombuffer(weights, np.float32).reshape(CHUNK_ROWS, WIDTH)
            used += n
        mean = (total / np.maximum(used, 1)).astype(np.float32)
        return pd.DataFrame({"chunk": [chunk["chunk"].iloc[0]], "weights": [mean.tobytes()]})

    updates = dealt.mapInArrow(run, "chunk int, part int, weights binary, seen binary")
    weights = np.zeros_like(untrained.weights)
    for chunk, mean in updates.groupBy("chunk").applyInPandas(average, "chunk int, weights binary").collect():
        weights[chunk * CHUNK_ROWS: (chunk + 1) * CHUNK_ROWS] = np.frombuffer(mean, np.float32).reshape(-1, WIDTH)
    untrained.weights = weights
    return untrained


SCORED = ("doc_id long, held_out boolean, row long, n_tokens long, n_frequent long, counted double, context double, "
          "rare array<long>, times array<int>")


def score_texts(docs: DataFrame) -> DataFrame:
    """Score rows of (doc_id, text, held_out), learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a
    smoothed unigram model) and score (the maximum-entropy model), both log10
    probabilities of the whole text. Every text ends in an end token, which is
    all that a null or empty text has. With nothing to learn from, all tokens
    are unknown. Counts of the most frequent words are broadcast, at most
    ``FREQUENT_WORDS`` since each has that share of all tokens; all others are
    joined.
    """
    spark = docs.sparkSession
    training = docs.where("not held_out").select("doc_id", "text")
    counts = materialize(token_counts(training), "token-counts")
    group = F.shiftrightunsigned("code", int(GROUP_SHIFT))
    masses, types, train_tokens = np.full(GROUPS, ADDED), 0, 0
    for g, n, v in counts.groupBy(group.alias("g")).agg(F.sum("n"), F.count("*")).collect():
        masses[g] += n + ADDED * v
        types, train_tokens = types + v, train_tokens + n
    least = max(1, train_tokens // FREQUENT_WORDS + 1)
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values("code")
    model = train_context(training, context_model(frequent, masses), 1 + train_tokens // PART_TOKENS)
    shared = spark.sparkContext.broadcast(
        (model, frequent["code"].to_numpy(np.int64), np.log10(frequent["n"].to_numpy(np.float64) + ADDED)))

    def run(batches):
        model, known, logs = shared.value
        for batch, codes, limits in _coded(batches):
            leaves = model.leaves_of(codes)
            context = model.log_probabilities(context_rows(codes, limits), leaves) / np.log(10) - model.log_masses[leaves]
            signed = codes.view(np.int64)
            at = np.minimum(np.searchsorted(known, signed), max(len(known) - 1, 0))
            common = known[at] == signed if len(known) else np.zeros(len(signed), bool)
            counted = np.where(common, logs[at], 0.0) if len(known) else np.zeros(len(signed))
            text = np.repeat(np.arange(batch.num_rows), np.diff(limits))[~common]
            rare = signed[~common]
            order = np.lexsort((rare, text))
            text, rare = text[order], rare[order]
            cuts = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (rare[1:] != rare[:-1])]) if len(rare) else np.zeros(0, np.int64)
            offsets = pa.array(np.searchsorted(text[cuts], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], batch["row"], pa.array(np.diff(limits)),
                 pa.array(np.add.reduceat(common.astype(np.int64), limits[:-1])), pa.array(np.add.reduceat(counted, limits[:-1])),
                 pa.array(np.add.reduceat(context, limits[:-1])),
                 pa.ListArray.from_arrays(offsets, pa.array(rare[cuts])),
                 pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.r_[cuts, len(rare)]).astype(np.int32)))],
                [f.split()[0] for f in SCORED.split(", ")])

    scored = materialize(docs.select("doc_id", "held_out", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        run, SCORED), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
        "row", F.col("r.rare").alias("code"), F.col("r.times").alias("times"))
    looked_up = rare.join(counts.where(F.col("n") < least), "code", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * F.log10(F.coalesce(F.col("n"), F.lit(0)) + ADDED)).alias("rare_counted"))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    total = float(np.log10(train_tokens + ADDED * (types + 1)))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.lit(total)).alias("base_score"), (counted + F.col("context")).alias("score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of the whole ``documents`` table; a tenth, by id, is held out of learning."""
    docs = id_and_text(read_table(spark, data_dir, "documents"))
    return score_texts(docs.withColumn("held_out", held_out(10, 0)))
