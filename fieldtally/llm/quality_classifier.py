"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a multivariate Gaussian over transformed text statistics. Moments of all
labelled documents are aggregated on the executors, so the driver collects only a few small
matrices. Each covariance is shrunk towards the pooled covariance and a diagonal matrix, with
weights chosen by cross-validation. It is factorised once, so scoring takes two triangular products.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fieldtally.llm.documents import sanitize_text
from fieldtally.llm.text_statistics import STATISTICS, text_statistics
from fieldtally.llm.workers import Batches, map_batches, map_texts
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import stage

# Added to every variance so that a feature that was constant in training cannot dominate the score.
_VARIANCE_FLOOR = 1e-3
# Grid of (pooling, shrinkage) weights for the pooled covariance and the diagonal target.
SHRINKAGES = tuple(product((0.1, 0.3, 0.5, 0.7), repeat=2))


@dataclass(frozen=True)
class Gaussian:
    """Multivariate normal distribution, stored as its mean and inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, omitting the constant that depends only on the dimension."""
        squared_mahalanobis = np.square(
            (points - self.mean) @ self.inverse_factor.T
        ).sum(1)
        return np.log(np.diag(self.inverse_factor)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class distributions for bad and good documents, with the prior log-odds of the good class."""

    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from ``moments[label]``, the summed outer products of ``[1, *features]``."""
        counts = moments[:, 0, 0]
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            standard_normal = Gaussian.of(
                np.zeros(len(moments[0]) - 1), np.eye(len(moments[0]) - 1)
            )
            return cls(standard_normal, standard_normal, prior_log_odds)

        means, covariances = zip(*map(_estimate_mean_and_covariance, moments))
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        variances = np.diag(_estimate_mean_and_covariance(moments.sum(0))[1])
        ridge = np.diag(shrinkage * variances + _VARIANCE_FLOOR)
        blended = [
            (1 - pooling) * class_cov + pooling * pooled_cov
            for class_cov in covariances
        ]
        bad, good = (
            Gaussian.of(m, (1 - shrinkage) * c + ridge) for m, c in zip(means, blended)
        )
        return cls(bad, good, prior_log_odds)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature vector."""
        log_likelihood_ratio = self.good.log_density(points) - self.bad.log_density(
            points
        )
        log_odds = self.prior_log_odds + log_likelihood_ratio
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    shrinkages: Sequence[tuple[float, float]] = SHRINKAGES,
    folds: int = 5,
) -> QualityModel:
    """Fit the classifier on all documents whose ``quality`` in ``labels`` is 0 or 1.

    K-fold cross-validation selects the pair in ``shrinkages`` with the lowest squared error,
    taking the first on a tie. Identical texts are assigned to the same fold.

    Labels with a null id or quality are ignored, and conflicting labels for an id resolve to the
    minimum. Documents are not deduplicated. If either class has no examples, every document scores
    the smoothed proportion of good examples, which is 0.5 for an empty training set.
    """
    if folds < 2 or not shrinkages:
        raise ValueError(
            "cross-validation needs at least two folds and one pair of shares"
        )
    valid_labels = labels.where(col("quality").isin(0, 1))
    label_lookup = Lookup(
        valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label")), "doc_id"
    )
    if label_lookup.is_small:
        docs = label_lookup.attach(docs.select("doc_id", "text"), how="left_semi")
    features = map_texts(sanitize_text(), _extract_features, "array<double>").alias(
        "point"
    )
    fold = pmod(xxhash64(sanitize_text()), lit(folds)).alias("fold")
    # Materialise the features so that no task needs two Python workers at once.
    examples = label_lookup.attach(stage(docs.select("doc_id", fold, features))).drop(
        "doc_id"
    )

    dim = len(STATISTICS) + 1
    moments = _sum_over_batches(
        examples, partial(_moments, folds), (folds, 2, dim, dim)
    )
    train_moments = [
        np.delete(moments, held_out, axis=0).sum(0) for held_out in range(folds)
    ]
    candidates = [
        [QualityModel.from_moments(m, *params) for params in shrinkages]
        for m in train_moments
    ]
    errors = _sum_over_batches(
        examples, partial(_squared_errors, candidates), (len(shrinkages),)
    )
    return QualityModel.from_moments(moments.sum(0), *shrinkages[errors.argmin()])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that the full text is good quality.

    Scoring depends only on the text, treats null as empty and needs no shuffle. An existing
    ``score`` column is overwritten, and all other columns are preserved.
    """
    return docs.withColumn(
        "score", map_texts(sanitize_text(), partial(_score_texts, model), "double")
    )


def keep_good_documents(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, leaving their columns unchanged."""
    return docs.where(
        map_texts(sanitize_text(), partial(_score_texts, model), "double") >= min_score
    )


def _estimate_mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _extract_features(texts: pa.Array) -> pa.Array:
    features = pa.FixedSizeListArray.from_arrays(
        text_statistics(texts).ravel(), len(STATISTICS)
    )
    return features.cast(pa.list_(pa.float64()))


def _sum_over_batches(
    examples: DataFrame, batch_fn: Callable[..., np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``batch_fn(points, labels, folds)`` returns per batch."""

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            points = batch["point"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            totals = batch_fn(
                points, batch["label"].to_numpy(), batch["fold"].to_numpy()
            ).ravel()
            yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})

    sums = (
        map_batches(examples, compute_partial_sums, "cell LONG, total DOUBLE")
        .groupBy("cell")
        .sum("total")
    )
    result = np.zeros(shape)
    for flat_index, total in sums.collect():
        result.flat[flat_index] = total
    return result


def _moments(
    n_folds: int, points: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    rows = np.insert(points, 0, 1, axis=1)
    groups = (
        rows[(folds == f) & (labels == label)]
        for f in range(n_folds)
        for label in (0, 1)
    )
    return np.array([group.T @ group for group in groups])


def _squared_errors(
    rivals: list[list[QualityModel]],
    points: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Sum each candidate's squared error across folds; ``rivals[fold]`` hold out that fold."""
    errors = np.zeros(len(rivals[0]))
    for fold, models in enumerate(rivals):
        x_val, y_val = points[folds == fold], labels[folds == fold]
        errors += [
            np.square(model.probabilities(x_val) - y_val).sum() for model in models
        ]
    return errors


def _score_texts(model: QualityModel, texts: pa.Array) -> pa.Array:
    return pa.array(model.probabilities(text_statistics(texts)))
