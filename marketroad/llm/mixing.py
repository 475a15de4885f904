"""Mixing a corpus to target weights by iterative proportional fitting.

The tokens of each combination of source, language and topic are added up, and
the sums are raked: scaled to the targets of one dimension after the other
until all of them hold at once. A combination's raked tokens over its own
tokens give the rate at which its documents are drawn. A rate can't exceed 1, so
combinations that are drawn whole are held there and the others are raked around them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketroad.llm.arrow import free_name, materialised
from marketroad.session import run_dir

#: Stands for all values that given targets leave out.
OTHER = "(other)"
#: Raking ends when every value is this near to its target, or after so many rounds.
TOLERANCE = 0.005
ROUNDS = 30
#: Combinations that are raked in memory at most; more are raked as a distributed table.
LOCAL_ROWS = 100_000

#: Topics by telling words, tried in this order; a text takes the topic with most of them.
TOPICS = {
    "law": ("license", "licensed", "copyright", "rights", "terms", "court", "law"),
    "technology": ("software", "code", "data", "computer", "http", "api", "password"),
    "commerce": ("price", "order", "shipping", "customer", "sale", "buy"),
    "health": ("health", "medical", "patient", "doctor", "disease"),
    "science": ("research", "theory", "energy", "experiment", "university"),
}


def topic_of(text: Column, topics: Mapping[str, Sequence[str]] = TOPICS) -> Column:
    """The topic whose words a text uses most, the first of equals; ``general`` if it uses none."""
    every = "|".join(word for words in topics.values() for word in words)
    found = F.regexp_extract_all(F.lower(text), F.lit(rf"\b({every})\b"), F.lit(1))

    def uses(words: Sequence[str]) -> Column:
        return F.size(F.filter(found, lambda word: word.isin(*words)))

    counts = [uses(words) for words in topics.values()]
    best = F.greatest(*counts)
    pick = F.lit("general")
    for name, count in reversed(list(zip(topics, counts, strict=True))):
        pick = F.when((count == best) & (best > 0), F.lit(name)).otherwise(pick)
    return F.when(F.coalesce(F.size(found), F.lit(0)) > 0, pick).otherwise(F.lit("general"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, so that joins know how small it is."""
    path = run_dir(df.sparkSession, "mixing")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def reachable(values: DataFrame, total: float) -> DataFrame:
    """Add ``wanted`` to values with ``tokens`` and ``weight``: ``total`` tokens in proportion to the weights.

    No value can give more tokens than it has; the others make up for it.
    """
    scale = total / (values.agg(F.sum("weight")).first()[0] or 1.0)
    while True:
        whole = F.col("weight") * scale >= F.col("tokens")
        held, free = values.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("weight")))).first()
        grown = (total - (held or 0.0)) / free if free else scale
        if grown <= scale * (1 + 1e-9):
            return values.withColumn("wanted", F.least("tokens", F.col("weight") * scale))
        scale = grown


def _rake_arrays(table: pd.DataFrame, dims: Sequence[str], rounds: int, tolerance: float) -> np.ndarray:
    """The rates of :func:`rake` for a small table."""
    tokens, rate = table["tokens"].to_numpy(), np.ones(len(table))
    places = [pd.factorize(table[d])[0] for d in dims]
    wants = []
    for d, place in zip(dims, places, strict=True):
        wants.append(np.zeros(place.max(initial=-1) + 1))
        wants[-1][place] = table[f"wanted_{d}"]
    for _ in range(rounds):
        miss = 0.0
        for place, want in zip(places, wants, strict=True):
            held = np.bincount(place, np.where(rate >= 1, tokens, 0.0))
            free = np.bincount(place, np.where(rate < 1, tokens * rate, 0.0))
            uncapped = np.bincount(place, tokens * rate)
            miss = max(miss, np.max(np.abs(held + free - want) / np.maximum(want, 1e-300), initial=0.0, where=want > 0))
            scale = np.ones(len(want))
            np.divide(want, uncapped, out=scale, where=(uncapped > 0) & (want < held * (1 - 1e-12)))
            np.divide(want - held, free, out=scale, where=(free > 0) & (want > held))
            rate = np.minimum(rate * scale[place], 1e100)
        if miss < tolerance:
            break
    return rate


def rake(
    cells: DataFrame,
    dims: Sequence[str],
    rounds: int = ROUNDS,
    tolerance: float = TOLERANCE,
    local_rows: int = LOCAL_ROWS,
) -> DataFrame:
    """Add ``rate`` to ``cells``: the part of its ``tokens`` that each combination gives, or all if it is over 1.

    ``wanted_<dim>`` holds the tokens wanted of a row's value in each of
    ``dims``. One dimension after the other is scaled to them. Combinations that
    reach a rate of 1 are held there, and the others are scaled to what is
    missing. It ends when every value is within ``tolerance`` of its target, or
    after ``rounds`` if the targets contradict each other. Up to ``local_rows``
    combinations are raked in memory, as a job for each step would take longer.
    """
    if cells.count() <= local_rows:
        table = cells.toPandas()
        return cells.sparkSession.createDataFrame(
            list(zip(*(table[c].tolist() for c in cells.columns), _rake_arrays(table, dims, rounds, tolerance).tolist(), strict=True)),
            cells.schema.add("rate", "double"),
        )
    tokens, rate = F.col("tokens"), F.col("rate")
    cells = cells.withColumn("rate", F.lit(1.0))
    for _ in range(rounds):
        cells = cells.withColumn("miss", F.lit(0.0))
        for d in dims:
            sums = cells.groupBy(d).agg(
                F.max(f"wanted_{d}").alias("want"),
                F.sum(F.when(rate >= 1, tokens).otherwise(0.0)).alias("held"),
                F.sum(F.when(rate < 1, tokens * rate).otherwise(0.0)).alias("free"),
                F.sum(tokens * rate).alias("uncapped"),
            )
            want, held, free = F.col("want"), F.col("held"), F.col("free")
            miss = F.when(want > 0, F.abs(held + free - want) / want).otherwise(0.0)
            scale = (
                F.when((free > 0) & (want > held), (want - held) / free)
                .when((F.col("uncapped") > 0) & (want < held * (1 - 1e-12)), want / F.col("uncapped"))
                .otherwise(1.0)
            )
            sums = sums.select(d, scale.alias("scale"), miss.alias("value_miss"))
            cells = _stored(
                cells.join(sums, d)
                .withColumns({"rate": F.least(rate * F.col("scale"), F.lit(1e100)), "miss": F.greatest("miss", "value_miss")})
                .drop("scale", "value_miss")
            )
        if (cells.agg(F.max("miss")).first()[0] or 0.0) < tolerance:
            break
    return cells.drop("miss")


def drawing_rates(
    sums: DataFrame,
    dims: Sequence[str],
    targets: Mapping[str, Mapping[str, float]],
    power: float,
    part: float,
    **raking,
) -> DataFrame:
    """The ``probability`` for each combination of ``dims`` in ``sums``, whose words are in ``tokens``."""
    spark = sums.sparkSession
    total = part * (sums.agg(F.sum("tokens")).first()[0] or 0.0)
    cells = sums.where("tokens > 0")
    for d in dims:
        if shares := targets.get(d):
            table = spark.createDataFrame([(str(k), float(v)) for k, v in shares.items()], f"{d} string, _share double")
            named = F.col("_share").isNotNull()
            cells = cells.join(table, d, "left").withColumns({
                f"_{d}": F.when(named, F.col(d)).otherwise(F.lit(OTHER)),
                f"_weight_{d}": F.coalesce("_share", F.lit(float(shares.get(OTHER, 0.0)))),
            }).where(F.col(f"_weight_{d}") > 0).drop("_share")
        else:
            cells = cells.withColumns({f"_{d}": F.col(d), f"_weight_{d}": F.lit(None).cast("double")})
    cells = _stored(cells)
    total = min(total, cells.agg(F.sum("tokens")).first()[0] or 0.0)
    for d in dims:
        values = cells.groupBy(f"_{d}").agg(F.sum("tokens").alias("tokens"), F.max(f"_weight_{d}").alias("weight"))
        values = _stored(values.withColumn("weight", F.coalesce("weight", F.pow("tokens", F.lit(power)))))
        wanted = reachable(values, total).select(f"_{d}", F.col("wanted").alias(f"wanted__{d}"))
        cells = cells.join(wanted, f"_{d}").drop(f"_weight_{d}")
    raked = rake(_stored(cells), [f"_{d}" for d in dims], **raking)
    # The whole draw has the wanted size even if the targets contradict each other.
    drawn = reachable(_stored(raked.withColumn("weight", F.col("tokens") * F.col("rate"))), total)
    # Sums of fractions differ in their last digits from run to run.
    drawn = drawn.select(*dims, F.round(F.col("wanted") / F.col("tokens"), 12).alias("rate"))
    rate = F.when(F.col("tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(1.0)
    return _stored(sums.join(drawn, list(dims), "left").select(*dims, rate.alias("probability")))


def mixing_probabilities(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    power: float = 0.7,
    part: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    seed: int = 42,
) -> DataFrame:
    """Every row with its probability to be drawn, and whether it is.

    Returns ``id_col``, ``source``, ``lang``, ``topic``, ``n_tokens`` (words
    between white space), ``probability`` and ``sampled``. ``targets`` maps
    any of source, lang and topic to shares of tokens by value; values that it
    leaves out share the entry ``(other)``, or go if there is none. In dimensions
    without targets, every value's target is its own share raised to ``power``:
    1 keeps the mix, 0 makes all values equal, and values between lift the small
    ones. ``part`` of all tokens is drawn, so a value's share can't exceed its own
    share over ``part``; higher targets are cut to that and the other values share
    the rest. NULL counts as the value ``(none)``. Rows without words carry no
    weight and are drawn at the rate of their combination, or always if it has no
    words at all. The draw depends on the id and ``seed`` only, so repeated rows
    are drawn together.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")
    dims = ("source", "lang", "topic")
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("(none)")).alias("source"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("(none)")).alias("lang"),
        topic_of(F.col(text_col)).alias("topic"),
        words.alias("n_tokens"),
    )
    rows = materialised(rows)
    sums = _stored(rows.groupBy(*dims).agg(F.sum("n_tokens").cast("double").alias("tokens")))
    rates = drawing_rates(sums, dims, targets or {}, power, part)
    draw = F.shiftrightunsigned(F.xxhash64("_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return rows.join(rates, list(dims)).select(
        F.col("_id").alias(id_col), *dims, "n_tokens", "probability", (draw < F.col("probability")).alias("sampled")
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`mixing_probabilities` draws, with all their columns.

    Rows are told apart by id and text together, so rows without an id are drawn one by one.
    """
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col)))
    drawn = mixing_probabilities(keyed, id_col=key, text_col=text_col, **settings).where("sampled")
    return keyed.join(drawn.select(key).distinct(), key, "left_semi").select(docs.columns)
