"""Score texts for quality with a regularised quadratic discriminant over statistics of whole texts.

Good and poor texts are each described by a normal distribution of their
``text_statistics``. Its covariance is shrunk towards that of both kinds
together, and then towards plain variances, so it stays well-conditioned with
few labels. A text's score compares its log densities under the two, which
come from Mahalanobis distances computed with Cholesky factors that are
inverted once, when the model is made.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from railyard.llm.text_statistics import STATISTICS, text_statistics
from railyard.sources.store import materialize


@dataclass(frozen=True)
class Density:
    """A normal distribution scaled by the share of its kind, with its inverted Cholesky factor at hand."""

    mean: np.ndarray
    covariance: np.ndarray
    share: float
    inverse_factor: np.ndarray = field(init=False)
    offset: float = field(init=False)

    def __post_init__(self) -> None:
        factor = np.linalg.cholesky(self.covariance)
        object.__setattr__(self, "inverse_factor", np.linalg.inv(factor))
        object.__setattr__(self, "offset", float(np.log(self.share) - np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Log density of each row, up to a constant that all kinds share."""
        return self.offset - 0.5 * (((rows - self.mean) @ self.inverse_factor.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """The densities of good and poor texts, or neither where there are too few labels to tell them apart."""

    good: Density | None
    poor: Density | None
    good_share: float


def _moments(labelled: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """For either label, the number of rows, the mean and the covariance of the statistics.

    One row of sums for each label comes back from Spark, however many rows are labelled.
    """
    n = len(STATISTICS)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    x = [F.col("statistics")[i] for i in range(n)]
    sums = labelled.groupBy("quality").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.sum(value) for value in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"),
    )
    moments = {}
    for row in sums.collect():
        mean, products = np.array(row["sums"]) / row["rows"], np.zeros((n, n))
        for (i, j), total in zip(pairs, row["products"], strict=True):
            products[i, j] = products[j, i] = total / row["rows"]
        moments[row["quality"]] = row["rows"], mean, products - np.outer(mean, mean)
    return moments


def learn_quality(labelled: DataFrame, to_pooled: float = 0.05, to_variances: float = 0.2) -> QualityModel:
    """Fit the model to rows with ``statistics`` and ``quality`` (1 good, 0 poor); others are ignored.

    Each covariance is replaced by that of both kinds together to a share of
    ``to_pooled``, and then by the variances of both alone to a share of
    ``to_variances``. With fewer than two examples of either kind, the model
    gives every text the share of good labels, or one half without labels.
    """
    moments = _moments(labelled.filter(F.col("quality").isin(0, 1) & F.col("statistics").isNotNull()))
    rows = {kind: moments[kind][0] if kind in moments else 0 for kind in (0, 1)}
    total = sum(rows.values())
    good_share = (rows[1] + 1) / (total + 2)
    if min(rows.values()) < 2:
        return QualityModel(None, None, good_share)
    pooled = sum(count * covariance for count, _, covariance in moments.values()) / total
    variances = np.diag(np.maximum(np.diag(pooled), 1e-6))
    densities = {}
    for kind, (count, mean, covariance) in moments.items():
        shrunk = (1 - to_pooled) * covariance + to_pooled * pooled
        densities[kind] = Density(mean, (1 - to_variances) * shrunk + to_variances * variances, count / total)
    return QualityModel(densities[1], densities[0], good_share)


def quality_score(model: QualityModel) -> Callable[[Column], Column]:
    """A function for columns of ``text_statistics``: the chance, from 0 to 1, that a text is a good one."""

    @F.arrow_udf(DoubleType())
    def score(statistics: pa.Array) -> pa.Array:
        rows = statistics.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
        if model.good is None or model.poor is None:
            return pa.array(np.full(len(rows), model.good_share))
        difference = model.good.log_density(rows) - model.poor.log_density(rows)
        return pa.array(1 / (1 + np.exp(-np.clip(difference, -500, 500))))

    return score


def held_out() -> Column:
    """A fixed third of all documents, by a checksum of the id, that takes no part in learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def quality_report(documents: DataFrame, labels: DataFrame, folder: str, threshold: float = 0.5) -> DataFrame:
    """Per document: ``doc_id``, whether it is held out of learning, its ``score``, and ``predicted`` (1 from ``threshold`` up).

    Texts are read once: their statistics are stored below ``folder``, and
    learning and scoring use these. Null and empty texts are scored as texts
    without words. Repeated rows are scored alike, and a repeated label counts
    as often as it is there; other columns are not read.
    """
    measured = documents.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    measured = materialize(measured, f"{folder}/statistics")
    labelled = measured.filter(~held_out()).join(labels.select("doc_id", "quality"), "doc_id")
    model = learn_quality(labelled)
    scored = measured.select("doc_id", held_out().alias("held_out"), quality_score(model)(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
