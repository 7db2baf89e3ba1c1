"""Mix sources, languages and topics to target shares.

Iterative proportional fitting: documents are summed into cells of (source,
language, topic); the cells' weights are scaled to one target after another
until all marginals fit.  Each document is then sampled with its cell's
calibrated probability.  Only the table of cells is iterated over, and it holds
sums, so neither its size nor any source's share of rows matters much.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ["source", "lang", "topic"]
WORDS = r"[^\x20\x09-\x0D]+"


def text_form(text: Column) -> Column:
    """A stand-in for topics: the form of a text, from its length and its table bars."""
    size, bars = F.length(text), F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return (F.when(text.isNull() | (size < 200), "note").when(bars * 50 > size, "table")
            .when(size < 4000, "article").otherwise("long read"))


def placed(docs: DataFrame, topic: Column | None = None, *passed: str) -> DataFrame:
    """``doc_id, source, lang, topic, n_tokens`` and the columns ``passed``; a NULL source, language or topic is the value ``unknown``."""
    named = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(F.col("text")) if topic is None else topic}
    return docs.select("doc_id", *(F.coalesce(c.cast("string"), F.lit("unknown")).alias(k) for k, c in named.items()),
                       F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("n_tokens"), *passed)


def cell_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").cast("double").alias("tokens")).where("tokens > 0").checkpoint()


def tempered_targets(cells: DataFrame, power: float = 0.85) -> DataFrame:
    """``dimension, value, share``: each value's share of tokens, raised to ``power`` so that small ones gain."""
    each = [cells.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("value")).agg(F.sum("tokens").alias("tokens"))
            for d in DIMENSIONS]
    return reduce(DataFrame.union, each).select("dimension", "value", F.pow("tokens", F.lit(power)).alias("share"))


def rake(cells: DataFrame, targets: DataFrame, tolerance: float = 0.005, rounds: int = 20) -> DataFrame:
    """``cells`` with ``weight``: tokens wanted from each cell, as a share of all.

    ``targets`` (dimension, value, share) is scaled to sum to 1 in each dimension
    over the values that occur.  Values without a target, or with a share that is not
    positive, are left out of the mix.  Stops when every marginal is within
    ``tolerance`` of its target, relatively, or after ``rounds``.
    """
    now = cells.withColumn("weight", F.col("tokens"))
    for d in DIMENSIONS:
        own = (targets.where((F.col("dimension") == d) & (F.col("share") > 0))
               .groupBy(F.col("value").alias(d)).agg(F.max("share").alias(f"{d}_share")))
        now = now.join(own, d)
    now = now.checkpoint()
    sums = [now.groupBy(d).agg(F.first(f"{d}_share").alias("s")).agg(F.sum("s")).first()[0] or 1.0 for d in DIMENSIONS]
    for d, total in zip(DIMENSIONS, sums):
        now = now.withColumn(f"{d}_share", F.col(f"{d}_share") / F.lit(total))
    for _ in range(rounds):
        for d in DIMENSIONS:
            held = F.sum("weight").over(Window.partitionBy(d))
            now = now.withColumn("weight", F.col("weight") * F.col(f"{d}_share") / held)
        now = now.checkpoint()
        gaps = [now.groupBy(d).agg(F.abs(F.sum("weight") / F.first(f"{d}_share") - 1).alias("gap")) for d in DIMENSIONS]
        if (reduce(DataFrame.union, [g.select("gap") for g in gaps]).agg(F.max("gap")).first()[0] or 0.0) <= tolerance:
            break
    return now.select(*DIMENSIONS, "tokens", "weight")


def sampling_rates(rows: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """``source, lang, topic, probability`` in the wanted proportion, as large as can be.

    Cells that would have to be repeated are kept whole; they hold at most 1 % of the
    wanted tokens, so that a tiny cell does not hold all others down.
    """
    cells = cell_sums(rows)
    weights = rake(cells, tempered_targets(cells) if targets is None else targets)
    rates = weights.withColumn("rate", F.col("weight") / F.col("tokens"))
    whole = rates.agg(F.sum("weight")).first()[0] or 1.0
    most = rates.agg(F.expr(f"percentile(rate, 0.99, cast(ceil(1e9 * weight / {whole!r}) as bigint))")).first()[0] or 1.0
    return rates.select(*DIMENSIONS, F.least(F.lit(1.0), F.col("rate") / F.lit(most)).alias("probability"))


def draw(docs: DataFrame, targets: DataFrame | None = None, topic: Column | None = None, seed: int = 0) -> DataFrame:
    """``document`` (all its columns), source, lang, topic, n_tokens, probability of the sampled documents.

    A document is drawn if a number derived from ``doc_id`` and ``seed`` lies under its
    cell's probability, so the same input gives the same sample.  Documents without
    words are never drawn.  An empty table gives no rows.
    """
    whole = placed(docs.withColumn("_document", F.struct("*")), topic, "_document")
    rates = sampling_rates(placed(docs, topic), targets)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (whole.join(rates, DIMENSIONS).where((F.col("n_tokens") > 0) & (chance < F.col("probability")))
            .select(F.col("_document").alias("document"), *DIMENSIONS, "n_tokens", "probability"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The sampled documents with their own columns."""
    return draw(docs, **settings).select("document.*")
