"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are densities of insulting words, how close they stand to words
that address the reader, and rates of capitals, exclamations and disguised
spellings. The insulting words are a short list plus word beginnings that
labelled toxic texts use far more often than clean ones, which covers
inflected forms and languages that the list lacks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.llm.arrow import beside, map_columns, materialised

#: Labelled rows that a model is fitted on at most.
MAX_LABELLED_ROWS = 20_000
#: Learned word beginnings that a lexicon keeps at most.
MAX_STEMS = 2_000
STEM_CHARS = 4
#: A learned beginning occurs in at least so many toxic texts, and so large a part of the texts with it are toxic.
MIN_TOXIC_TEXTS, MIN_TOXIC_PART = 5, 0.6
THRESHOLD = 0.3
#: Without trees, two insults in a hundred words make a text toxic.
INSULTING = 20.0

#: Common insults in English, known before any label is seen.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic "
    "pig retard scum scumbag shit stupid trash ugly vermin worthless"
).split()
#: Words that address the reader, in English, German, French and Spanish.
ADDRESSES = frozenset("you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta vous votre tú ti tus usted".split())
NEAR_WORDS = 5

FEATURES = (
    "insult_weight", "insult_density", "insult_count", "insult_kinds", "insults_near_you",
    "you_density", "capitals", "exclamations", "disguised", "log_words",
)

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[a-z]+[0-9@$*!]+[a-z][a-z0-9@$*!]*")
_PLAIN = str.maketrans("013457@$!", "oieastasi", "*")
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for a whole text; ``lexicon`` maps word beginnings to weights."""
    text = text or ""
    low = text.lower()
    words = _WORD.findall(low)
    n = max(1, len(words))
    at = [i for i, word in enumerate(words) if word[:STEM_CHARS] in lexicon]
    stems = [words[i][:STEM_CHARS] for i in at]
    odd = _DISGUISED.findall(low)
    stems += [stem for word in odd if (stem := word.translate(_PLAIN)[:STEM_CHARS]) in lexicon]
    near = sum(not ADDRESSES.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in at)
    weights = [lexicon[stem] for stem in stems]
    return [
        float(sum(weights)),
        sum(weights) / n,
        float(len(stems)),
        float(len(set(stems))),
        near / n,
        sum(map(ADDRESSES.__contains__, words)) / n,
        len(text.encode().translate(None, _NOT_CAPITALS)) / max(1, len(text)),
        text.count("!") / n,
        len(odd) / n,
        math.log1p(len(words)),
    ]


def with_features(docs: DataFrame, lexicon: dict[str, float], text_col: str, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every row, as the struct ``row``, and its features."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(texts):
        return list(map(list, zip(*(text_features(text, shared.value) for text in texts), strict=True)))

    return beside(docs, keep, [text_col], run, ", ".join(f"{f} double" for f in FEATURES))


def learn_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "_toxic") -> dict[str, float]:
    """Weights from 0 to 1 for the beginnings of insulting words.

    A learned beginning weighs as much as the part of the texts with it that
    are toxic. The texts of ``labelled`` are counted in Spark; only beginnings
    above the limits come back, ``MAX_STEMS`` at most.
    """

    def run(batches):
        for texts, labels in batches:
            toxic, every = Counter(), Counter()
            for text, label in zip(texts, labels, strict=True):
                stems = {w[:STEM_CHARS] for w in _WORD.findall((text or "").lower()) if len(w) >= STEM_CHARS}
                every.update(stems)
                if label:
                    toxic.update(stems)
            yield [list(every), [toxic[s] for s in every], list(every.values())]

    counts = map_columns(labelled.select(text_col, label_col), run, "stem string, toxic long, n long")
    part = F.col("toxic") / (F.col("n") + 1)
    found = (
        counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (part >= MIN_TOXIC_PART))
        .select("stem", part.alias("part"))
        .orderBy(F.desc("part"), "stem").limit(MAX_STEMS)
    )
    return {word[:STEM_CHARS]: 0.8 for word in INSULTS} | {row.stem: row.part for row in found.toLocalIterator()}


@dataclass
class ToxicityModel:
    """A fitted scorer; without trees a text's score follows from its density of insults alone."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    steps: IsotonicRegressionModel | None

    def _scored(self, docs: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
        features = with_features(docs, self.lexicon, text_col, keep)
        if self.trees is None:
            return features.withColumn("score", 1 - F.exp(-INSULTING * F.col("insult_density")))
        return _calibrated(_raw(features, self.trees), self.steps)

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
        """``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every row.

        A NULL or empty text is scored by its features, which are all zero.
        """
        scored = self._scored(docs, text_col, [id_col])
        return scored.select(f"row.{id_col}", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

    def accepted(self, docs: DataFrame, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
        """The rows of ``docs``, with all their columns, that score below ``threshold``."""
        return self._scored(docs, text_col, docs.columns).where(F.col("score") < threshold).select("row.*")


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(features)


def _raw(features: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.transform(_assembled(features))
    return scored.withColumn("_raw", vector_to_array("probability").getItem(1))


def _calibrated(raw: DataFrame, steps: IsotonicRegressionModel) -> DataFrame:
    """Isotonic regression gives equal scores along a step; a hundredth of the raw score keeps their order."""
    return steps.transform(raw).withColumn("score", F.col("_step") * 0.99 + F.col("_raw") * 0.01)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = MAX_LABELLED_ROWS,
) -> ToxicityModel:
    """Fit a model to the rows of ``docs`` that ``labels`` marks 0 or 1 in ``label_col``.

    At most about ``max_rows`` labelled rows, chosen by a hash of the id, are
    used. A third of them teaches the lexicon, a third the trees, and a third
    the calibration, so that no part judges texts it was fitted to. If a class
    is missing from the middle or last third, texts are scored by their density
    of insults.
    """
    marks = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic"))
    total = marks.count()
    part = F.pmod(F.xxhash64("_id", F.lit("sample")), F.lit(1_000_000))
    sample = marks.where(part < int(1_000_000 * min(1.0, max_rows / max(1, total))))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")
    third = F.pmod(F.xxhash64("_id", F.lit("third")), F.lit(3))
    rows = materialised(rows.withColumn("_third", third))
    lexicon = learn_lexicon(rows.where("_third = 0"), "_text")
    features = with_features(rows.where("_third > 0"), lexicon, "_text", ["_third", "_toxic"])
    features = materialised(features.select("row.*", *FEATURES).coalesce(4))
    seen = {(r._third, r._toxic) for r in features.select("_third", "_toxic").distinct().collect()}
    if any((third, label) not in seen for third in (1, 2) for label in (0, 1)):
        return ToxicityModel(lexicon, None, None)
    trees = GBTClassifier(
        featuresCol="_features", labelCol="_toxic", maxIter=12, maxDepth=3, seed=7, minInstancesPerNode=5
    ).fit(_assembled(features.where("_third = 1")))
    steps = IsotonicRegression(featuresCol="_raw", labelCol="_toxic", predictionCol="_step").fit(
        _raw(features.where("_third = 2"), trees).withColumn("_toxic", F.col("_toxic").cast("double"))
    )
    return ToxicityModel(lexicon, trees, steps)
