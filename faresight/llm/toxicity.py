"""Toxicity scoring by weak supervision.

Many weak voters look at a text: each is a word or word beginning of a mined
lexicon, or a pattern of writing. A voter votes for toxic or abstains. A
generative label model estimates how often each voter speaks up in toxic and in
clean texts and how far voters repeat one another within either class, and turns
their votes and the noisy labels into posterior labels. A linear classifier over
the same hashed features is then trained on these posteriors and scores every
text.

The model is fitted on a bounded sample (see ``labelled_sample``) and has at most
``MAX_VOTERS`` voters; scoring reads every text whole. Rows repeated in the input
are scored once each, other columns are ignored, an empty table gives an empty
result, and without toxic labels every text counts as clean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import (
    BYTE_CODES, LOWER, byte_table, held_out, id_and_text, materialize, span_hashes, text_bytes, text_slices, word_spans,
)
from faresight.sources.tables import read_table

BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS
PREFIX_BYTES = (4, 5, 6, 7, 8)
MAX_VOTERS = 800
MIN_TOXIC_TEXTS = 5
MIN_LIFT = 3.0
LABEL_TRUST = 0.95

IN_WORD = byte_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
# Patterns of writing that vote beside the lexicon: shouting capitals and strings of exclamation marks.
PATTERNS = ((byte_table(lambda b: 65 <= b <= 90), 0.3), (byte_table(lambda b: b == 33), 0.02))


def text_features(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs: hashed words, word beginnings, and patterns above the last bucket."""
    lower = LOWER[raw]
    starts, stops, limits = word_spans(lower, ends, IN_WORD)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(limits))
    codes = BYTE_CODES[lower]
    width = BUCKETS + len(PATTERNS)
    keys = [text * width + (span_hashes(codes, starts, stops) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
    for n in PREFIX_BYTES:
        long = stops - starts > n
        begun = span_hashes(codes, starts[long], starts[long] + n) + np.uint64(n << 40)
        keys.append(text[long] * width + ((begun * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    sizes = np.maximum(np.diff(ends), 1)
    for i, (table, share) in enumerate(PATTERNS):
        total = np.r_[0, np.cumsum(table[raw])]
        keys.append(np.flatnonzero((total[ends[1:]] - total[ends[:-1]]) / sizes > share) * width + BUCKETS + i)
    found = np.unique(np.concatenate(keys))
    return found // width, found % width


def choose_voters(labelled: DataFrame) -> np.ndarray:
    """Features that speak for toxicity: present mostly in texts labelled toxic, the most telling first."""

    def run(batches):
        for batch in text_slices(batches):
            text, feature = text_features(*text_bytes(batch["text"]))
            found, at = np.unique(feature, return_inverse=True)
            toxic = np.bincount(at, batch["toxic"].to_numpy()[text], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.bincount(at, minlength=len(found)) - toxic), pa.array(toxic)], ["feature", "clean", "toxic"])

    counts = labelled.select("text", "toxic").mapInArrow(run, "feature long, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= MIN_TOXIC_TEXTS)
    found = counts.toPandas().sort_values("feature")
    feature, clean, toxic = (found[c].to_numpy(np.int64) for c in ("feature", "clean", "toxic"))
    sizes = np.array(labelled.groupBy().agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).first(), float)
    lift = np.log((toxic + 0.5) / (sizes[1] + 1)) - np.log((clean + 0.5) / (sizes[0] + 1))
    good = np.flatnonzero(lift > MIN_LIFT)
    return np.sort(feature[good[np.argsort(-lift[good] * np.sqrt(toxic[good]), kind="stable")][:MAX_VOTERS]])


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Probability that each text is toxic, from binary ``votes`` (texts by voters) and noisy labels.

    Expectation maximisation estimates both rates of every voter, and how voters
    correlate once the class of a text is accounted for. Each one's evidence is
    divided by its summed correlation with all voters, itself included, so that
    voters who repeat one another count for one; correlations within the noise
    of the sample count as none. A voter that stays silent is no evidence.
    """
    chance = np.where(labels > 0, LABEL_TRUST, 1 - LABEL_TRUST).astype(np.float32)
    trust = np.log(LABEL_TRUST / (1 - LABEL_TRUST)) * np.where(labels > 0, 1, -1)
    noise = 3 / np.sqrt(len(votes))
    for _ in range(rounds):
        toxic, clean = chance.sum(), (1 - chance).sum()
        hit = (chance @ votes + 0.5) / (toxic + 1)
        false = ((1 - chance) @ votes + 0.5) / (clean + 1)
        unexplained = votes - np.outer(chance, (hit - false).astype(np.float32)) - false.astype(np.float32)
        unexplained /= np.maximum(np.sqrt(np.einsum("ij,ij->j", unexplained, unexplained)), 1e-9)
        correlation = unexplained.T @ unexplained
        shared = np.where(correlation > noise, correlation, 0).sum(axis=0)
        evidence = np.log(hit / false) / np.maximum(shared, 1)
        score = np.log(toxic / clean) + trust + votes @ evidence.astype(np.float32)
        chance = (1 / (1 + np.exp(-np.clip(score, -30, 30)))).astype(np.float32)
    return chance


def fit_linear(votes: np.ndarray, targets: np.ndarray, steps: int = 500, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by gradient descent with momentum.

    Toxic and clean texts weigh the same in total, so a rare class is not
    drowned by the other.
    """
    targets = targets.astype(np.float32)
    balance = targets / targets.sum() / 2 + (1 - targets) / (1 - targets).sum() / 2
    weights, speed = np.zeros(votes.shape[1], np.float32), np.zeros(votes.shape[1], np.float32)
    bias, bias_speed, rate = 0.0, 0.0, np.float32(4)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(votes @ weights + np.float32(bias), -30, 30))) - targets) * balance
        speed = np.float32(0.9) * speed - rate * (error @ votes + np.float32(penalty) * weights)
        bias_speed = 0.9 * bias_speed - float(rate * error.sum())
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def _present(voters: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(text, voter) pairs of a batch."""
    text, feature = text_features(*text_bytes(batch["text"]))
    at = np.minimum(np.searchsorted(voters, feature), len(voters) - 1)
    hit = voters[at] == feature
    return text[hit], at[hit]


def train(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Voters, weights and bias from a bounded table of (text, toxic)."""
    voters = choose_voters(labelled)
    if not len(voters):
        return voters, np.zeros(0), -5.0

    def run(batches):
        for batch in text_slices(batches):
            text, voter = _present(voters, batch)
            offsets = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.ListArray.from_arrays(offsets, pa.array(voter.astype(np.int32)))],
                                             ["toxic", "voters"])

    rows = labelled.select("text", "toxic").mapInArrow(run, "toxic int, voters array<int>").toPandas()
    votes = np.zeros((len(rows), len(voters)), np.float32)
    for i, spoken in enumerate(rows["voters"]):
        votes[i, spoken] = 1
    return voters, *fit_linear(votes, posterior_labels(votes, rows["toxic"].to_numpy()))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5) of rows with ``doc_id`` and ``text``; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        voters, weights, bias = shared.value
        for batch in text_slices(batches):
            total = np.full(batch.num_rows, bias)
            if len(voters):
                text, voter = _present(voters, batch)
                total += np.bincount(text, weights[voter], batch.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double, predicted int")


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_texts: int = 12_000) -> DataFrame:
    """About ``sample_texts`` labelled texts outside the held-out fold, chosen by a hash of their id."""
    usable = labels.where("toxic is not null").where(~held_out(5, 0)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_texts / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return materialize(found.repartition(12), "labelled-texts")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table; a fifth of the labels, by id, is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    model = train(labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return score(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
