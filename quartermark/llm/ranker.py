"""Bradley-Terry quality ranker, trained on preferences and applied with a quantile threshold.

Each document has a strength, linear in its text features, and is preferred to another with
probability ``sigmoid(difference of strengths)``. Training is logistic regression on the feature
differences of a bounded sample of pairs. Features, scores and the threshold cover all documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermark.llm.batches import Rows, map_rows
from quartermark.llm.rows import bounded_sample, text_or_empty
from quartermark.llm.scratch import store
from quartermark.llm.text_features import FEATURES, extract_text_features

# Maximum number of labelled documents or preference pairs used for training.
MAX_EXAMPLES = 50_000

# Number of training pairs sampled per labelled document.
_PAIRS_PER_EXAMPLE = 4

_RIDGE_PENALTY = 0.01
_MIN_SCALE = 0.02
_QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class Ranker:
    """Feature ``weights`` and the linear calibration that maps a strength to log odds."""

    weights: tuple[float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def strength(self, features: Column) -> Column:
        """Return the Bradley-Terry strength of a document."""
        return sum(features[i] * weight for i, weight in enumerate(self.weights))

    def score(self, strength: Column) -> Column:
        """Convert a strength to a probability between 0 and 1."""
        return (1 + F.tanh((self.slope * strength + self.intercept) / 2)) / 2


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Compute and materialize (``doc_id``, ``features``) for each row of ``documents``.

    Texts are not truncated, and null text is treated as empty. Rows with null ids and duplicate
    rows are preserved. Other columns are ignored, so only the text can affect a score.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary")
    )
    return store(
        map_rows(texts, _extract_feature_rows, "doc_id long, features array<double>"),
        "features",
    )


def fit_on_preferences(
    features: DataFrame, preferences: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Ranker:
    """Fit a ranker on at most ``max_examples`` (``winner``, ``loser``) id pairs.

    A score is the probability of being preferred to the average document in those pairs. Pairs with
    a null or unknown id are ignored, and duplicate pairs count each time. With no valid pairs, all
    scores are 0.5.
    """
    pairs = bounded_sample(
        preferences.select("winner", "loser"), max_examples, "winner", "loser"
    )
    for side in ("winner", "loser"):
        pairs = pairs.join(
            _deduplicate_by_id(features).toDF(side, f"{side}_features"), side
        )
    sample = pairs.toArrow().sort_by([("winner", "ascending"), ("loser", "ascending")])
    winners = _features_to_matrix(sample["winner_features"])
    losers = _features_to_matrix(sample["loser_features"])
    weights = _fit_pairwise_weights(winners - losers)
    mean_strength = (winners + losers).sum(axis=0) @ weights / max(2 * len(winners), 1)
    return Ranker(tuple(weights.tolist()), intercept=-float(mean_strength))


def fit_on_labels(
    features: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Ranker:
    """Fit a ranker on at most ``max_examples`` labelled documents, ranking ``quality`` 1 above 0.

    Scores are calibrated to the probability of label 1. Null, conflicting and unmatched labels are
    ignored. Unless both classes are present, all documents get the same score.
    """
    consistent_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where(F.col("quality").isin(0, 1))
    )
    examples = consistent_labels.join(_deduplicate_by_id(features), "doc_id")
    sample = (
        bounded_sample(examples, max_examples, "doc_id").toArrow().sort_by("doc_id")
    )
    inputs = _features_to_matrix(sample["features"])
    is_positive = sample["quality"].to_numpy() == 1
    positives = inputs[is_positive]
    negatives = inputs[~is_positive]
    n_pairs = (
        _PAIRS_PER_EXAMPLE * len(inputs) if len(positives) and len(negatives) else 0
    )
    rng = np.random.default_rng(0)
    weights = _fit_pairwise_weights(
        rng.choice(positives, n_pairs) - rng.choice(negatives, n_pairs)
    )

    # Platt's smoothed targets keep the calibration finite when the classes are perfectly separable.
    targets = np.where(
        is_positive,
        (len(positives) + 1) / (len(positives) + 2),
        1 / (len(negatives) + 2),
    )
    design_matrix = np.column_stack([inputs @ weights, np.ones(len(inputs))])
    return Ranker(
        tuple(weights.tolist()),
        *fit_logistic(design_matrix, targets, ridge=1e-6).tolist(),
    )


def rank_documents(
    features: DataFrame, ranker: Ranker, drop_share: float = 0.1
) -> DataFrame:
    """Compute ``strength``, ``score`` and a ``selected`` flag for every row.

    A row is selected unless its strength is below the corpus's ``drop_share`` quantile, which is
    approximated over all rows with a rank error of at most 0.01%. Ties at the quantile are selected.
    """
    strengths = features.select(
        "doc_id", ranker.strength(F.col("features")).alias("strength")
    )
    (threshold,) = strengths.agg(
        F.percentile_approx("strength", drop_share, _QUANTILE_ACCURACY)
    ).first()
    strength = F.col("strength")
    return strengths.withColumns(
        {"score": ranker.score(strength), "selected": strength >= threshold}
    )


def fit_logistic(
    inputs: np.ndarray, targets: np.ndarray | float, ridge: float
) -> np.ndarray:
    """Fit weights that minimize mean logistic loss plus a ridge penalty, using damped Newton steps."""
    n_samples = max(len(inputs), 1)
    weights = np.zeros(inputs.shape[1])

    def compute_loss(candidate: np.ndarray) -> float:
        logits = inputs @ candidate
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() / n_samples + ridge * candidate @ candidate / 2

    while True:
        probabilities = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (probabilities - targets) / n_samples + ridge * weights
        hessian = (
            (inputs.T * (probabilities * (1 - probabilities))) @ inputs / n_samples
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        previous_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - new_loss < 1e-14:
            return weights


def _fit_pairwise_weights(differences: np.ndarray) -> np.ndarray:
    """Fit weights on winner-minus-loser features, scaled so the ridge penalty applies evenly."""
    rms = np.sqrt((differences**2).sum(axis=0) / max(len(differences), 1))
    scale = np.maximum(rms, _MIN_SCALE)
    return fit_logistic(differences / scale, 1.0, _RIDGE_PENALTY) / scale


def _deduplicate_by_id(features: DataFrame) -> DataFrame:
    """Keep the lexicographically greatest feature vector per ``doc_id`` for training."""
    return features.groupBy("doc_id").agg(F.max("features").alias("features"))


def _extract_feature_rows(texts: Rows) -> Rows:
    return ((doc_id, extract_text_features(data)) for doc_id, data in texts)


def _features_to_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
