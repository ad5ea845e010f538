"""Missing incident types, predicted from descriptions.

Most descriptions are common phrases, so the other incidents with the same description vote first.
A description that no other typed incident shares is judged by its words, with naive Bayes. Every
incident is taken out of the counts before its own type is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.functions.text import normalize_description

# Bounds of the word model: the most frequent words, and the most frequent types.
MODEL_WORDS = 20_000
MODEL_TYPES = 200


class WordModel:
    """How many incidents of each type hold each word."""

    def __init__(self, types: list[int], totals: list[int], counts: dict[str, np.ndarray]):
        self.types, self.totals, self.counts = types, np.array(totals, float), counts

    def predict(self, words: list[str], own: int | None) -> int | None:
        """Likeliest type of a description; an incident of type ``own`` is left out of the counts."""
        leave = np.array([t == own for t in self.types], float)
        totals = self.totals - leave
        if not (totals > 0).any():
            return None
        known = [self.counts[w] for w in set(words) if w in self.counts]
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.log(totals)
            for count in known:
                score = score + np.log((np.maximum(count - leave, 0) + 0.5) / (totals + 1))
        return self.types[int(np.where(totals > 0, score, -np.inf).argmax())]


def fit_words(described: DataFrame) -> WordModel:
    """Count words over all typed incidents; ``described`` has ``descripcion``, ``tipo`` and ``n`` incidents."""
    typed = described.where("tipo is not null")
    types = (typed.groupBy("tipo").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "tipo").limit(MODEL_TYPES).collect())
    words = (typed.select("tipo", "n", F.explode(F.array_distinct(F.split("descripcion", " "))).alias("palabra"))
             .groupBy("palabra", "tipo").agg(F.sum("n").alias("n")))
    frequent = words.groupBy("palabra").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "palabra").limit(MODEL_WORDS)
    place = {r["tipo"]: i for i, r in enumerate(types)}
    counts: dict[str, np.ndarray] = {}
    for r in words.join(F.broadcast(frequent), "palabra").collect():  # bounded by words and types
        if r["tipo"] in place:
            counts.setdefault(r["palabra"], np.zeros(len(types)))[place[r["tipo"]]] = r["n"]
    return WordModel([r["tipo"] for r in types], [r["n"] for r in types], counts)


def predict_types(novedad_servicio: DataFrame) -> DataFrame:
    """Incidents with ``tipo_predicho``, NULL where there is no description or nothing to learn from."""
    text = F.nullif(normalize_description(F.col("descripcion")), F.lit(""))
    rows = novedad_servicio.withColumn("_texto", text)
    described = (rows.where("_texto is not null").groupBy(F.col("_texto").alias("descripcion"), F.col("tipo_novedad_id").alias("tipo"))
                 .agg(F.count("*").alias("n")))
    # A description has at most one entry for each type, however many incidents share it.
    votes = described.groupBy("descripcion").agg(F.collect_list(F.when(
        F.col("tipo").isNotNull(), F.struct(F.col("n"), (-F.col("tipo")).alias("menos_tipo")))).alias("votos"))
    own = F.coalesce(F.col("tipo"), F.lit(0))
    others = F.transform("votos", lambda v: F.struct(
        (v["n"] - F.when(F.col("tipo").isNotNull() & (v["menos_tipo"] == -own), 1).otherwise(0)).alias("n"), v["menos_tipo"]))
    best = F.array_max(F.filter(others, lambda v: v["n"] > 0))  # most votes, then the smaller type
    pairs = described.join(votes, "descripcion").select("descripcion", "tipo", (-best["menos_tipo"]).alias("votado"))
    model = fit_words(described)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [None if pd.notna(v) else model.predict(d.split(" "), None if pd.isna(t) else int(t))
                    for d, t, v in zip(frame["descripcion"], frame["tipo"], frame["votado"])]
            frame["votado"] = frame["votado"].astype("Int64").fillna(pd.Series(made, index=frame.index, dtype="Int64"))
            yield frame.astype({"tipo": "Int64"})

    predicted = pairs.mapInPandas(judge, "descripcion string, tipo long, votado long").select(
        F.col("descripcion").alias("_texto"), F.col("tipo").alias("_tipo"), F.col("votado").alias("tipo_predicho"))
    matches = (rows["_texto"] == predicted["_texto"]) & rows["tipo_novedad_id"].eqNullSafe(predicted["_tipo"])
    return rows.join(predicted, matches, "left").select(*[rows[c] for c in novedad_servicio.columns], "tipo_predicho")


def fill_types(predicted: DataFrame) -> DataFrame:
    """Replace missing types by predicted ones; ``tipo_registrado`` keeps what was reported."""
    return predicted.withColumn("tipo_registrado", F.col("tipo_novedad_id")).withColumn(
        "tipo_novedad_id", F.coalesce("tipo_novedad_id", "tipo_predicho"))
