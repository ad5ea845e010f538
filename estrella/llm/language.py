"""Language identification with string kernels.

Two texts are alike when they share many letter n-grams of one to three bytes; each
n-gram counts once per text (a blended-spectrum presence kernel, scaled so that a text
is fully like itself). A few texts per language serve as Nystroem landmarks: their
kernel values give every text a short feature vector, on which one ridge regression
per language learns to tell that language from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.llm.shared_tables import without
from estrella.llm.text_blocks import LOWER_ASCII, blocks

UNKNOWN = "und"
# Bounds of the training sample: distinct texts per language, and how many of them are landmarks.
TEXTS_PER_LANGUAGE = 150
LANDMARKS_PER_LANGUAGE = 24
MAX_LANGUAGES = 2000
RIDGE = 0.1
# Fewer sampled texts than this do not show how low a known language can score.
LEAST_CALIBRATED = 100

# Letters in lower case; every other ASCII byte separates words and counts as a space.
_FOLDED = LOWER_ASCII.copy()
_FOLDED[:128][~np.isin(np.arange(128), np.arange(97, 123)) & ~np.isin(np.arange(128), np.arange(65, 91))] = 0x20


class _Grams:
    """Distinct n-grams of texts, as numbers below 2**24."""

    def __init__(self) -> None:
        self.place = np.zeros(1 << 24, np.int32)

    def distinct(self, data: np.ndarray) -> np.ndarray:
        """Each n-gram of one to three bytes once; runs of spaces count as one."""
        b = _FOLDED[data]
        if len(b) > 1:
            b = b[np.concatenate([[True], (b[1:] != 0x20) | (b[:-1] != 0x20)])]
        b = b.astype(np.int32)
        two = b[:-1] << 8 | b[1:]
        codes = np.concatenate([b, two, two[:-1] << 8 | b[2:]]) if len(b) > 1 else b
        order = np.arange(len(codes), dtype=np.int32)
        self.place[codes] = order  # the last of equal n-grams stays
        return codes[self.place[codes] == order]


@dataclass
class LanguageModel:
    """Landmarks as rows over the n-grams they hold, and a weight per landmark and language."""

    languages: list[str]
    grams: np.ndarray      # n-gram of each column, ascending
    landmarks: np.ndarray  # landmarks x n-grams, scaled presence
    weights: np.ndarray    # landmarks x languages


def _presence(grams: _Grams, column_of: np.ndarray, width: int, texts: list[np.ndarray]) -> np.ndarray:
    """Scaled presence of the landmarks' n-grams in each text; column 0 takes all others."""
    rows = np.zeros((len(texts), width + 1), np.float32)
    for row, text in zip(rows, texts):
        found = grams.distinct(text)
        row[column_of[found]] = 1 / np.sqrt(max(1, len(found)))
    return rows[:, 1:]


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit on a sample of texts; landmarks are the first texts of each language."""
    if not texts:
        return LanguageModel([], np.zeros(0, np.int32), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    names, label = np.unique(np.array(languages, dtype=object).astype(str), return_inverse=True)
    chosen = np.concatenate([np.flatnonzero(label == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(names))])
    grams = _Grams()
    data = [np.frombuffer(t.encode("utf-8"), np.uint8) for t in texts]
    columns = np.unique(np.concatenate([grams.distinct(data[i]) for i in chosen]))
    column_of = np.zeros(1 << 24, np.int32)
    column_of[columns] = np.arange(1, len(columns) + 1)
    x = _presence(grams, column_of, len(columns), data)
    marks = x[chosen]
    # Nystroem map: kernel values with the landmarks, made orthonormal through their own kernel.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    useful = values > 1e-6 * values[-1]
    to_features = vectors[:, useful] / np.sqrt(values[useful])
    z = (x @ marks.T).astype(np.float64) @ to_features
    z1 = np.hstack([z, np.ones((len(z), 1))])
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    solved = np.linalg.solve(z1.T @ z1 + RIDGE * np.eye(z1.shape[1]), z1.T @ target)
    weights = np.vstack([to_features @ solved[:-1], solved[-1:]])
    return LanguageModel(names.tolist(), columns.astype(np.int32), marks, weights.astype(np.float32))


def _margins(model: LanguageModel, grams: _Grams, column_of: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """How much each text resembles each language: near 1 if it is that one, near -1 if not."""
    x = _presence(grams, column_of, len(model.grams), texts)
    return x @ model.landmarks.T @ model.weights[:-1] + model.weights[-1]


def _columns(model: LanguageModel) -> np.ndarray:
    column_of = np.zeros(1 << 24, np.int32)
    column_of[model.grams] = np.arange(1, len(model.grams) + 1)
    return column_of


def _score(margins: np.ndarray) -> np.ndarray:
    return np.clip((margins.max(axis=1) + 1) / 2, 0, 1)


def least_score(texts: list[str], languages: list[str]) -> float:
    """Score that texts of known languages reach when the model has not learnt from them.

    Each quarter of the texts is scored by a model of the others. 0 if there are too few to tell.
    """
    least, grams = 1.0, _Grams()
    if len(texts) < LEAST_CALIBRATED:
        return 0.0
    for fold in range(4):
        learnt = [i for i in range(len(texts)) if i % 4 != fold]
        model = fit([texts[i] for i in learnt], [languages[i] for i in learnt])
        known = [np.frombuffer(t.encode("utf-8"), np.uint8) for t, label in zip(texts[fold::4], languages[fold::4])
                 if label in model.languages and any(c.isalpha() for c in t)]
        if known:
            least = min(least, float(_score(_margins(model, grams, _columns(model), known)).min()))
    return least


def training_sample(labelled: DataFrame, text: str = "text", label: str = "lang",
                    per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """Up to ``per_language`` distinct texts of every language, chosen by their hash.

    A first pass counts distinct texts per language, so the second passes on only about as
    many as are needed; copies of one text count once. Rows without text or label are left out.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(label).cast("string").alias("label"))
    rows = rows.where("text is not null and label is not null").withColumn("h", F.xxhash64("text"))
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.approx_count_distinct("h").alias("n"))
              .limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different labels")
    if not counts:
        return [], []
    # Twice as many as needed, on average, of the range of hash values.
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, 2 * per_language / max(1, n)))])
    near = F.pmod(F.col("h"), F.lit(1 << 30)) < share[F.col("label")] * (1 << 30)
    first = Window.partitionBy("label").orderBy("h", "text")
    sample = (rows.where(near).groupBy("label", "h").agg(F.min("text").alias("text"))
              .withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language)
              .orderBy("label", "n").select("text", "label").collect())
    return [r["text"] for r in sample], [r["label"] for r in sample]


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text alone.

    Texts that are null or hold no letter get ``und`` and score 0, as do all texts when the
    model knows no language. Ties go to the language first in the alphabet. Existing columns of
    these names are replaced.
    """
    has_letter = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))
    docs = without(docs, "lang_pred", "score")
    source = docs.select("*", has_letter.alias("_has_letter"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, column_of = _Grams(), _columns(model)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for piece, block in blocks(batches, text):
            best, score = np.full(block.count, len(model.languages)), np.zeros(block.count)
            known = piece.column("_has_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            rows = np.flatnonzero(known)
            for some in np.array_split(rows, len(rows) // 256 + 1):
                if len(some):
                    margins = _margins(model, grams, column_of, [block.data[block.bounds[i]:block.bounds[i + 1]] for i in some])
                    best[some] = margins.argmax(axis=1)
                    score[some] = _score(margins)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)],
                names=[*columns, "lang_pred", "score"])

    return source.mapInArrow(run, fields + "lang_pred string, score double")


def held_out(key: str = "doc_id") -> Column:
    """The fold that is never learnt from: a quarter of the documents, by checksum of their id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, with the fold that the model did not learn from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit(*training_sample(docs.where(~held_out()).select("text", "lang")))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return predict(rows, model).drop("text")


def keep_identified(docs: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """Documents in a language that the model knows; a missing label becomes the predicted one.

    Learns from the labelled documents themselves. Texts that are null or hold no letter go, and so do
    texts without a label that score lower than texts of known languages do. If no document has a
    label, nothing can be learnt and all documents stay.
    """
    sample = training_sample(docs, text, label)
    model = fit(*sample)
    if not model.languages:
        return docs
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])  # so that no name clashes with a prediction's
    known = F.col(f"c{names.index(label)}").isNotNull() | (F.col("score") >= least_score(*sample))
    found = predict(plain, model, f"c{names.index(text)}").where((F.col("lang_pred") != UNKNOWN) & known)
    return found.select(*[(F.coalesce(f"c{i}", "lang_pred") if name == label else F.col(f"c{i}")).alias(name)
                          for i, name in enumerate(names)])
