"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (every source
weighs the same) and 1 (as found) and normalised. The exponent is found by bisection:
the largest that reaches a target entropy, raised again where a small source would be
repeated too often. The weights become rows in passes: every source is read whole as
many times as its budget allows, then in part. Each pass orders a source's rows anew by
hashed blocks, and the part taken is the start of that order up to the token budget.

Tokens are measured as UTF-8 bytes, which grow with a text in every script, also in those
that put no blanks between words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.llm.shared_tables import settled, without

# Smallest accepted evenness of the mix: entropy as a share of that of equal weights.
TARGET_EVENNESS = 0.97
# No source's rows appear more often than this.
MAX_PASSES = 3.0
MAX_SOURCES = 100_000
_BLOCK_BITS = 12
_HASH_BITS = 48


def weights_at(tokens: list[int], exponent: float) -> list[float]:
    """Normalised weights of the sources for one exponent; sources without tokens weigh nothing."""
    most = max(tokens, default=0)
    raised = [(t / most) ** exponent if t else 0.0 for t in tokens]
    total = sum(raised)
    return [r / total for r in raised] if total else raised


def evenness(weights: list[float]) -> float:
    """Entropy of the weights as a share of the largest possible."""
    used = [w for w in weights if w > 0]
    return -sum(w * math.log(w) for w in used) / math.log(len(used)) if len(used) > 1 else 1.0


def passes_at(tokens: list[int], exponent: float) -> list[float]:
    """Passes over each source when the least repeated one is read once."""
    ratio = [w / t if t else 0.0 for w, t in zip(weights_at(tokens, exponent), tokens)]
    least = min((r for r in ratio if r), default=1.0)
    return [r / least for r in ratio]


def find_exponent(tokens: list[int], target: float = TARGET_EVENNESS, max_passes: float = MAX_PASSES) -> float:
    """Largest exponent that reaches the target evenness, or the smallest that keeps the pass limit."""
    def bisect(reached) -> float:
        """Border between exponents that satisfy ``reached`` (below) and those that do not (above)."""
        low, high = 0.0, 1.0
        if reached(high):
            return high
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if reached(middle) else (low, middle)
        return low

    even = bisect(lambda x: evenness(weights_at(tokens, x)) >= target)
    if max(passes_at(tokens, even), default=0) <= max_passes:
        return even
    low, high = even, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if max(passes_at(tokens, middle)) <= max_passes else (middle, high)
    return high


def _cuts(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the place before which its rows together stay within the budget.

    Sums per block find the block in which the budget runs out; the next level looks only
    at that block. The last window sees the few rows that share a block of blocks.
    """
    left, shift = budgets, _HASH_BITS
    found = rows
    for _ in range(2):
        shift -= _BLOCK_BITS
        blocks = (found.withColumn("_block", F.shiftright("_place", shift))
                  .groupBy("_source", "_block").agg(F.sum("_tokens").alias("_sum")))
        running = Window.partitionBy("_source").orderBy("_block")
        # The block that overruns the budget, with what the blocks before it leave.
        left = (blocks.withColumn("_total", F.sum("_sum").over(running)).join(F.broadcast(left), "_source")
                .where("_total > _budget and _total - _sum <= _budget")
                .select("_source", "_block", (F.col("_budget") - F.col("_total") + F.col("_sum")).alias("_budget")))
        found = (found.withColumn("_block", F.shiftright("_place", shift))
                 .join(F.broadcast(left.select("_source", "_block")), ["_source", "_block"], "left_semi")
                 .drop("_block"))
        left = left.select("_source", "_budget")
    running = Window.partitionBy("_source").orderBy("_place")  # equal places are taken or left together
    return (found.withColumn("_total", F.sum("_tokens").over(running)).join(F.broadcast(left), "_source")
            .where("_total > _budget").groupBy("_source").agg(F.min("_place").alias("_cut")))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                target: float = TARGET_EVENNESS, max_passes: float = MAX_PASSES, seed: int = 17) -> DataFrame:
    """Repeat rows so that the sources' tokens follow tempered weights.

    Adds ``weight`` (of the row's source), ``pass_no`` from 0 and ``place`` (order within the
    source and pass); existing columns of these names are replaced. Every row appears at least
    once; the total budget is the least for which that holds. Null is a source of its own. Rows
    without text weigh nothing and follow their source. Equal rows are repeated alike.
    """
    spark = docs.sparkSession
    docs = without(docs, "weight", "pass_no", "place")
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))

    def place(pass_no: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), pass_no, F.col(key), value), 64 - _HASH_BITS)

    rows = settled(docs.select(named.alias("_source"), F.octet_length(value).cast("long").alias("_tokens"),
                               place(F.lit(-1)).alias("_place")))
    counts = rows.groupBy("_source").agg(F.sum("_tokens").alias("n")).orderBy("_source").limit(MAX_SOURCES + 1).collect()
    if len(counts) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    tokens = [r["n"] for r in counts]
    exponent = find_exponent(tokens, target, max_passes)
    plan = [(r["_source"], w, max(1, math.floor(p + 1e-9)), int(max(0.0, p - max(1, math.floor(p + 1e-9))) * r["n"]))
            for r, w, p in zip(counts, weights_at(tokens, exponent), passes_at(tokens, exponent))]
    sources = spark.createDataFrame(plan, "_source string, weight double, _whole int, _budget long")
    cuts = settled(_cuts(rows, sources.select("_source", "_budget")))
    # One row per source: bounded by MAX_SOURCES.
    sources = sources.join(cuts, "_source", "left").select("_source", "weight", "_whole", F.coalesce("_cut", F.lit(0)).alias("_cut"))
    times = F.col("_whole") + (place(F.lit(-1)) < F.col("_cut")).cast("int")
    return (docs.withColumn("_source", named).join(F.broadcast(sources), "_source")
            .withColumn("pass_no", F.explode(F.sequence(F.lit(0), times - 1)))
            .withColumn("place", place(F.when(F.col("pass_no") < F.col("_whole"), F.col("pass_no")).otherwise(-1)))
            .drop("_source", "_whole", "_cut"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents a balanced mix of all sources reads, and in which pass and order."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "weight", "pass_no", "place")
