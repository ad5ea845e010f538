"""Toxicity scores that do not depend on which group of people a text mentions.

A sparse logistic regression over words and word beginnings learns from labelled texts.
Labelled data often mention some groups mostly in toxic texts, and a plain classifier then
takes the mention itself for toxic. So each labelled text with an identity term gets a
counterfactual twin in which the term is replaced by one of another group, and training
penalises the squared difference between the two scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.llm.language import held_out
from estrella.llm.shared_tables import without
from estrella.llm.text_blocks import TextBlock, blocks

# Bound of the training sample: texts of each label, bytes of one text, and letters of all of them.
TEXTS_PER_LABEL = 1_500
LONGEST_BYTES = 1 << 15
SAMPLE_BYTES = 10 << 20
TOXIC_FROM = 0.3
# Features are hashed to so many bits; the lengths of word beginnings are in bytes.
FEATURE_BITS = 18
BEGINNINGS = (4, 5, 6, 7, 8)
STEPS = 80
SPARSITY = 3e-4
# Standard deviations by which a feature's toxic share must differ from all texts' to be learnt.
TELLING = 2.0
FAIRNESS = 4.0

# Words for groups of people. Terms of one row can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("she", "he"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "locals", "foreigners"),
    ("disabled", "deaf", "blind", "old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("immigrés", "réfugiés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "refugiados"),
)


@dataclass
class ToxicityModel:
    """Weights of all hashed features and the constant; a constant of minus infinity scores 0."""

    weights: np.ndarray
    constant: float


def features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every distinct feature, in the order of texts."""
    block = block.lowered()
    starts, ends = block.words()
    text = block.text_of(starts).astype(np.int64)
    shift = np.uint64(64 - FEATURE_BITS)
    found = [text << FEATURE_BITS | (block.hashes(starts, ends) >> shift).astype(np.int64)]
    for length in BEGINNINGS:
        longer = ends - starts > length
        begin = starts[longer]
        hashed = (block.hashes(begin, begin + length) ^ np.uint64(length << 56)) >> shift
        found.append(text[longer] << FEATURE_BITS | hashed.astype(np.int64))
    distinct = np.unique(np.concatenate(found))
    return distinct >> FEATURE_BITS, distinct & ((1 << FEATURE_BITS) - 1)


def _sample_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The same for many texts, a few at a time to save memory."""
    found = [(row + start, feature) for start in range(0, len(texts), 100)
             for row, feature in [features(TextBlock.of(list(texts[start:start + 100])))]]
    return tuple(np.concatenate(side) for side in zip(*found))


def swap_identities(text: str, turn: int = 1, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text with every identity term replaced by the one ``turn`` places on in its row."""
    following = {term: row[(i + turn) % len(row)] for row in terms for i, term in enumerate(row)}

    if following.keys().isdisjoint(re.findall(r"\w+", text.lower())):
        return text

    def other(found: re.Match) -> str:
        word = following.get(found[0].lower(), found[0])
        return word.capitalize() if found[0][0].isupper() else word

    return re.sub(r"\w+", other, text)


def fit(texts: list[str], toxic: list[int], terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        rate: float | None = None, fairness: float = FAIRNESS) -> ToxicityModel:
    """Learn from texts with label 1 (toxic) or 0.

    ``rate`` is the share of toxic texts where scores will be used, by default the sample's own.
    ``fairness`` weighs the penalty on score changes between a text and its counterfactual twin.
    With a single label every text scores that label's value.
    """
    y, n, size = np.array(toxic, float), len(texts), 1 << FEATURE_BITS
    if not n or y.min() == y.max():
        return ToxicityModel(np.zeros(size, np.float32), np.inf if n and y[0] else -np.inf)
    row, feature = _sample_features(texts)
    twins = [(a, b) for a in texts if (b := swap_identities(a, 1, terms)) != a]
    pair = sign = changed = np.zeros(0, np.int64)
    if twins:  # features that only one text of a pair has
        ones, others = map(_sample_features, zip(*twins))
        keys = [r << FEATURE_BITS | f for r, f in (ones, others)]
        only = [np.setdiff1d(keys[0], keys[1]), np.setdiff1d(keys[1], keys[0])]
        sign = np.repeat([1, -1], [len(k) for k in only])
        pair, changed = np.concatenate(only) >> FEATURE_BITS, np.concatenate(only) & (size - 1)
    # Features that are about as frequent in toxic as in other texts tell nothing and would get no weight.
    rate_here, met = y.mean(), np.bincount(feature, minlength=size)
    surplus = np.bincount(feature, y[row], size) - met * rate_here
    telling = surplus ** 2 > TELLING ** 2 * met * rate_here * (1 - rate_here)
    row, feature = row[telling[feature]], feature[telling[feature]]
    weights, seen = np.zeros(size), np.zeros(size)
    # Both labels weigh as often as they will occur.
    share = np.clip(y.mean() if rate is None else rate, 1e-4, 1 - 1e-4)
    weight = np.where(y == 1, share / y.sum(), (1 - share) / (n - y.sum()))
    constant = np.log(share / (1 - share))
    for _ in range(STEPS):
        margin = np.bincount(row, weights[feature], n) + constant
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * weight
        slope = np.bincount(feature, error[row], size)
        if twins:
            gap = np.bincount(pair, sign * weights[changed], len(twins))
            slope += fairness / len(twins) * np.bincount(changed, sign * gap[pair], size)
        seen += slope ** 2
        step = 0.2 / (np.sqrt(seen) + 1e-8)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
        constant -= 0.5 * error.sum()
    return ToxicityModel(weights.astype(np.float32), float(constant))


def score_texts(model: ToxicityModel, block: TextBlock) -> np.ndarray:
    row, feature = features(block)
    margin = np.bincount(row, model.weights[feature], block.count) + model.constant
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def training_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                    per_label: int = TEXTS_PER_LABEL) -> tuple[list[str], list[int], float]:
    """Texts of up to ``per_label`` rows of each label, chosen by their key's hash, and the share of toxic rows.

    The rows are chosen from the labels alone, so that only their texts move. Rows without key, text or
    label are left out, and so are texts longer than LONGEST_BYTES. The share counts all labelled rows.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    rows = rows.where("key is not null and label in (0, 1)")
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], [], 0.0
    # Twice as many as needed, on average, of the range of hash values.
    limit = F.lit(0.0)
    for value, n in counts.items():
        limit = F.when(F.col("label") == value, F.lit(min(1.0, 2 * per_label / n))).otherwise(limit)
    near = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < limit * (1 << 30)
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    chosen = rows.where(near).withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    sample = (texts.where(F.octet_length("text") <= LONGEST_BYTES).join(F.broadcast(chosen), "key")
              .orderBy("n", "label", "text").select("text", "label").limit(2 * per_label).collect())
    kept, left = [], SAMPLE_BYTES
    for r in sample:
        left -= len(r["text"])
        if left < 0:
            break
        kept.append(r)
    return [r["text"] for r in kept], [r["label"] for r in kept], counts.get(1, 0) / sum(counts.values())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``toxic_from`` on).

    The whole text counts; null counts as the empty text, which gets the score of a text without
    known words. Equal texts get equal scores. Existing columns of these names are replaced. The
    weights travel with the tasks: one megabyte, whatever the data's size.
    """
    docs = without(docs, "score", "predicted")
    source = docs.withColumn("_text", F.col(f"`{text}`").cast("string"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, "_text"):
            score = score_texts(model, block)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:-1], pa.array(score), pa.array((score >= toxic_from).astype(np.int32))],
                names=[*columns, "score", "predicted"])

    return source.mapInArrow(run, fields + "score double, predicted int")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, with the fold that the model did not learn from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    texts, toxic, rate = training_sample(docs, labels.where(~held_out()))
    model = fit(texts, toxic, rate=rate)
    return score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
