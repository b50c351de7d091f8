"""Training and calibration of the classifier that decides which candidate spans to redact."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copaylake.llm.batches import make_batched_udf
from copaylake.llm.calibration import platt_scaling, sigmoid
from copaylake.llm.columns import text_or_empty
from copaylake.llm.pii.boosting import BoostedTrees
from copaylake.llm.pii.candidates import extract_features, find_candidate_spans
from copaylake.llm.pii.rules import KINDS
from copaylake.llm.vectors import to_matrix

_HOLDOUT_MODULUS = 4
_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, features: array<double>, label: boolean>>"
)
_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string(), "features": pa.list_(pa.float64()), "label": pa.bool_()}
    )
)


@dataclass(frozen=True, eq=False)
class SpanModel:
    """A PII span classifier: boosted trees, Platt scaling parameters and a redaction probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.trees.margins(features) + self.intercept)


def fit_span_model(
    annotated_df: DataFrame,
    target_precision: float = 0.95,
    max_candidates: int = 200_000,
) -> SpanModel:
    """Fit the classifier on ``text`` and its ground-truth ``spans`` (kind, start, end), treating nulls as empty.

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_candidates`` are
    sampled by text hash. A quarter of the texts are held out from tree training and used to calibrate the
    probabilities and select each kind's lowest threshold, at least 0.5, that meets ``target_precision``.
    """
    label_udf = make_batched_udf(annotated_df.sparkSession, _label, _CANDIDATES_SCHEMA)
    labelled_df = annotated_df.select(
        F.xxhash64("text").alias("draw"),
        label_udf(text_or_empty(), "spans").alias("candidates"),
    )
    candidates_df = labelled_df.select(
        "draw", F.posexplode("candidates").alias("place", "candidate")
    )
    sample = (
        candidates_df.orderBy("draw", "place")
        .limit(max_candidates)
        .select("draw", "candidate.*")
        .toArrow()
    )

    features, labels, kinds = (
        to_matrix(sample["features"]),
        sample["label"].to_numpy(),
        sample["kind"].to_numpy(),
    )
    holdout_mask = sample["draw"].to_numpy() % _HOLDOUT_MODULUS == 0
    if any(len(set(labels[mask])) < 2 for mask in (holdout_mask, ~holdout_mask)):
        raise ValueError(
            "Too few annotated texts: both right and wrong candidates are needed"
        )
    trees = BoostedTrees.fit(features[~holdout_mask], labels[~holdout_mask])

    margins, labels, kinds = (
        trees.margins(features[holdout_mask]),
        labels[holdout_mask],
        kinds[holdout_mask],
    )
    slope, intercept = platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def _label(texts: pa.Array, true_spans: pa.ListArray) -> pa.ListArray:
    labelled = []
    for text, spans in zip(texts.to_pylist(), true_spans.to_pylist(), strict=True):
        ground_truth = {
            (span["kind"], span["start"], span["end"]) for span in spans or () if span
        }
        labelled.append(
            [
                (
                    span.kind,
                    list(map(float, extract_features(text, span))),
                    span in ground_truth,
                )
                for span in find_candidate_spans(text)
            ]
        )
    return pa.array(labelled, _CANDIDATES_ARROW_TYPE)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 50, endpoint=False):
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= target_precision * len(accepted_labels):
            return float(threshold)
    return 1.0
