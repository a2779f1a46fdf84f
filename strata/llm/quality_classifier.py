"""Quality score by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over transformed text
statistics. Its covariance is shrunk towards the pooled one, so that a
measure that never varies in one class still has a width there. A document's
score is the probability of the good class from the difference of the two
log densities. The Cholesky factor of each covariance is inverted once after
fitting and becomes part of the scoring expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.text_stats import with_statistics

SHRINKAGE = 0.1
LEAST_VARIANCE = 1e-4
MIN_SCORE = 0.3
FOLDS = 5
FEATURES = ("length", "symbols", "exclamations", "repeats", "stutters", "capitals", "repeated_lines")


def features(stats: str = "stats") -> list[Column]:
    """Transformed statistics. Rates count some extra words, so that very short texts stay near 0."""
    count = lambda name: F.col(f"{stats}.{name}").cast("double")
    rate = lambda part, whole, extra: F.sqrt(count(part) / (count(whole) + extra))
    columns = (
        F.log1p(count("n_words")) / 10,
        rate("n_symbols", "n_words", 20),
        rate("n_exclamations", "n_words", 20),
        rate("n_repeat_words", "n_words", 20),
        rate("n_stutters", "n_words", 20),
        rate("n_capitals", "n_letters", 100),
        rate("n_dup_lines", "n_lines", 5),
    )
    return [column.alias(name) for name, column in zip(FEATURES, columns, strict=True)]


@dataclass(frozen=True)
class Gaussian:
    """One class: log share, mean, and inverted Cholesky factor of the covariance."""
    log_weight: float
    mean: np.ndarray
    inverse: np.ndarray

    def log_density(self) -> Column:
        """Log of share times density over the feature columns, without the constant both classes share."""
        centred = [F.col(name) - float(m) for name, m in zip(FEATURES, self.mean, strict=True)]
        distance = F.lit(0.0)
        for i, row in enumerate(self.inverse):
            part = sum((centred[j] * float(row[j]) for j in range(i + 1)), F.lit(0.0))
            distance = distance + part * part
        return F.lit(self.log_weight + float(np.log(np.diag(self.inverse)).sum())) - distance / 2


def fit(labelled: DataFrame) -> tuple[Gaussian, Gaussian] | float:
    """The bad and the good class from rows with the feature columns and ``good``.

    The moments are taken over all rows in one aggregation. Without both
    classes the result is the share of good rows, 0.5 if there are none.
    """
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    rows = labelled.groupBy("good").agg(
        F.count("*").alias("n"), *(F.avg(name).alias(name) for name in FEATURES),
        *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}_{j}") for i, j in pairs)).collect()
    total = sum(r.n for r in rows)
    if len(rows) < 2:
        return float(rows[0].good) if rows else 0.5
    spread = {}
    for r in rows:
        spread[r.good] = np.zeros((len(FEATURES), len(FEATURES)))
        for i, j in pairs:
            spread[r.good][i, j] = spread[r.good][j, i] = r[f"c{i}_{j}"]
    pooled = sum(r.n * spread[r.good] for r in rows) / total
    classes = {}
    for r in rows:
        covariance = (1 - SHRINKAGE) * spread[r.good] + SHRINKAGE * pooled + LEAST_VARIANCE * np.eye(len(FEATURES))
        classes[r.good] = Gaussian(float(np.log(r.n / total)), np.array([r[name] for name in FEATURES]),
                                   np.linalg.inv(np.linalg.cholesky(covariance)))
    return classes[False], classes[True]


def score(model: tuple[Gaussian, Gaussian] | float) -> Column:
    """Probability of the good class, from 0 to 1."""
    if isinstance(model, float):
        return F.lit(model)
    bad, good = model
    return 1 / (1 + F.exp(F.least(bad.log_density() - good.log_density(), F.lit(700.0))))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3) of every document.

    Labels without an id or a quality are ignored; a document labelled twice
    counts with its lower label. NULL and empty texts are scored as texts without words.
    """
    table = stored(with_statistics(docs, ["doc_id"]).select(
        "row.doc_id", *features()), "features")
    known = (labels.where("quality IS NOT NULL").where(~held_out())
             .groupBy("doc_id").agg((F.min("quality") == 1).alias("good")))
    result = score(fit(table.join(known, "doc_id")))
    return (table.select("doc_id", held_out().alias("held_out"), result.alias("score"))
            .withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"),
                           spark.read.parquet(f"{tables}/labels.parquet"))
