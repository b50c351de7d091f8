"""A toxicity classifier: logistic regression over hashed word n-grams, trained with FTRL-proximal.

Examples are hash-partitioned into shards. Each task runs FTRL-proximal (McMahan et al., Ad Click Prediction,
2013) on one shard, and each weight is averaged over the shards that contain its feature. L1 regularization
keeps the model sparse enough to broadcast, so scoring is a single pass without a shuffle.

Only a few of a document's thousands of n-grams are discriminative. Each binary feature is therefore scaled
by its absolute log-count ratio between the classes (Wang and Manning, Baselines and Bigrams, 2012), or
dropped if the ratio is not statistically significant. Both steps use global counts, not per-shard counts.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.llm.batches import (
    make_batched_udf,
    limit_arrow_batch_size,
    offsets_to_parent_indices,
    run_start_mask,
    iter_slices,
)
from copaylake.llm.calibration import platt_scaling, sigmoid
from copaylake.llm.columns import text_or_empty
from copaylake.llm.hashing import word_hashes
from copaylake.sources.scratch import materialize

# Distance between the two words of a pair: 1 gives bigrams, and 2 gives skip-grams.
_PAIR_DISTANCES = (1, 2)
_PAIR_HASH_MULTIPLIER = 0xA24BAED4963EE407
# Wide enough that hash collisions with a model feature are unlikely, even for book-length texts.
_FEATURE_BITS = 40
_BIAS_FEATURE = -1
# Critical value of the G-test at p = 0.05.
_CHI_SQUARE_THRESHOLD = 3.84
# Pseudocount for smoothing each feature's counts, split in proportion to the class priors.
_PRIOR_COUNT = 2
# Size of the prefilter table that rejects most features before the binary search.
_SIEVE_SIZE = 2**20


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sparse linear model: sorted ``features``, their ``weights``, and the ``bias`` in log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is toxic. No other column affects it.

        Features are based on presence rather than frequency and are not normalized by text length. Null
        and empty texts are scored on the bias alone, and identical texts get identical scores.
        """
        return docs_df.withColumn(
            "score", 1 / (1 + F.exp(-self.log_odds(docs_df.sparkSession)))
        )

    def log_odds(self, spark: SparkSession) -> Column:
        model_broadcast = spark.sparkContext.broadcast(
            (self.features, self.weights, self.bias)
        )
        return make_batched_udf(
            spark, lambda texts: _margins(texts, *model_broadcast.value), "double"
        )(text_or_empty())


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer. ``alpha`` and ``beta`` set per-coordinate learning rates; ``l1`` and ``l2`` set penalties."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 1.0
    epochs: int = 5

    def descend(
        self, rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Run FTRL-proximal on ``rows`` of column indices. Column j has ``values[j]``; column 0 has no L1 penalty."""
        z, grad_sq_sum = np.zeros((2, len(values)))
        l1 = np.full(len(values), self.l1)
        l1[0] = 0

        def compute_weights(columns: np.ndarray | slice) -> np.ndarray:
            thresholded_z = np.sign(z[columns]) * np.maximum(
                np.abs(z[columns]) - l1[columns], 0
            )
            return -thresholded_z / (
                (self.beta + np.sqrt(grad_sq_sum[columns])) / self.alpha + self.l2
            )

        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row_idx in rng.permutation(len(rows)):
                columns = rows[row_idx]
                weights = compute_weights(columns)
                prev_sq_sum = grad_sq_sum[columns]
                gradient = (
                    sigmoid(weights @ values[columns]) - labels[row_idx]
                ) * values[columns]
                grad_sq_sum[columns] = new_sq_sum = prev_sq_sum + gradient**2
                z[columns] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum))
                    / self.alpha
                    * weights
                )
        return compute_weights(slice(None))


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    ftrl: Ftrl = Ftrl(),
    max_examples: int = 200_000,
    shard_bytes: int = 2**23,
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` documents are sampled by id hash, which bounds both the broadcast labels
    and the weights collected to the driver. Each task holds about ``shard_bytes`` of text.

    Null ids and labels are ignored. Duplicate rows count once, and a document with conflicting labels
    counts as toxic. If there are no toxic examples, every text scores 0.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    valid_labels_df = labels_df.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).dropna()
    valid_labels_df = (
        valid_labels_df.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = materialize(
        labelled_df.withColumn("text", text_or_empty()).distinct(), "examples"
    )

    total_bytes, has_toxic = examples_df.agg(
        F.sum(F.octet_length("text") + 1), F.max("toxic")
    ).first()
    if not has_toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)
    num_shards = math.ceil(total_bytes / shard_bytes)
    features_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _select_features(examples_df, num_shards)
    )
    shards = examples_df.withColumn(
        "shard", F.pmod(F.hash("doc_id", "text"), F.lit(num_shards))
    ).groupBy("shard")
    shard_weights_df = shards.applyInArrow(
        lambda table: _fit_shard(table, *features_broadcast.value, ftrl),
        "feature long, weight double, examples long",
    )
    weighted_mean = F.sum(F.col("weight") * F.col("examples")) / F.sum("examples")
    mean_weights_df = shard_weights_df.groupBy("feature").agg(
        weighted_mean.alias("weight")
    )
    sparse_weights_df = mean_weights_df.filter(
        (F.col("weight") != 0) | (F.col("feature") == _BIAS_FEATURE)
    )
    features, weights = (
        column.to_numpy()
        for column in sparse_weights_df.toArrow().sort_by("feature").columns
    )
    return _recalibrate(
        ToxicityModel(features[1:], weights[1:], float(weights[0])), examples_df
    )


def _recalibrate(model: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    """Apply Platt scaling over all examples, since averaging shrinks weights that are zero in some shards."""
    margins_df = examples_df.select(
        F.round(model.log_odds(examples_df.sparkSession), 1).alias("margin"), "toxic"
    )
    histogram = margins_df.groupBy("margin", "toxic").count().toArrow()
    margin, toxic, count = (column.to_numpy() for column in histogram.columns)
    slope, intercept = platt_scaling(margin, toxic == 1, count)
    return ToxicityModel(
        model.features, slope * model.weights, slope * model.bias + intercept
    )


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature id and text index of every unigram, bigram and skip-gram."""
    unigram_hashes, offsets = word_hashes(texts.to_pylist(), np.strings.isalnum)
    word_to_text = offsets_to_parent_indices(offsets)
    hashes = [unigram_hashes]
    text_indices = [word_to_text]
    for distance in _PAIR_DISTANCES:
        within_text = word_to_text[:-distance] == word_to_text[distance:]
        pair_hashes = (
            unigram_hashes[:-distance]
            * np.uint64(pow(_PAIR_HASH_MULTIPLIER, distance, 2**64))
            + unigram_hashes[distance:]
        )
        hashes.append(pair_hashes[within_text])
        text_indices.append(word_to_text[distance:][within_text])
    return (np.concatenate(hashes) >> (64 - _FEATURE_BITS)).view(
        np.int64
    ), np.concatenate(text_indices)


def _deduplicate_features(
    features: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate features within each text and sort them by text index."""
    pairs = np.sort(text_indices << _FEATURE_BITS | features)
    pairs = pairs[run_start_mask(pairs)]
    return pairs & (2**_FEATURE_BITS - 1), pairs >> _FEATURE_BITS


def _present(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up each text's features in the sorted ``vocabulary`` and return the matching feature and text indices."""
    features, text_indices = hashed_features(texts)
    prefilter = np.zeros(_SIEVE_SIZE, bool)
    prefilter[vocabulary & (_SIEVE_SIZE - 1)] = True
    is_candidate = prefilter[features & (_SIEVE_SIZE - 1)]
    features, text_indices = _deduplicate_features(
        features[is_candidate], text_indices[is_candidate]
    )
    feature_indices = np.searchsorted(vocabulary[:-1], features)
    is_match = vocabulary[feature_indices] == features
    return feature_indices[is_match], text_indices[is_match]


def _select_features(
    examples_df: DataFrame, num_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select discriminative features using global counts and return their sorted ids and values.

    Feature ids are partitioned into ``num_ranges`` equal ranges, and each task counts one range at a time.
    """
    feature_count = make_batched_udf(examples_df.sparkSession, _feature_counts, "long")(
        "text"
    )
    counts_by_class = dict(
        examples_df.select("toxic", feature_count.alias("count"))
        .groupBy("toxic")
        .sum("count")
        .collect()
    )
    totals = np.array([counts_by_class.get(label, 0) + 1 for label in (0, 1)])
    class_priors = (totals / totals.sum())[:, None]

    def partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_features_by_range(batch, num_ranges)
            for batch in batches
            if len(batch)
        )

    ranges = (
        examples_df.select("text", "toxic")
        .mapInArrow(partition_features, "range long, tagged binary")
        .groupBy("range")
    )
    selected_df = ranges.applyInArrow(
        lambda table: _select_features_in_range(table["tagged"], class_priors),
        "feature long, value double",
    )
    features, values = (
        column.to_numpy() for column in selected_df.toArrow().sort_by("feature").columns
    )
    return features, values


def _feature_counts(texts: pa.Array) -> pa.Array:
    _, text_indices = _deduplicate_features(*hashed_features(texts))
    return pa.array(np.bincount(text_indices, minlength=len(texts)))


def _partition_features_by_range(
    examples: pa.RecordBatch, num_ranges: int
) -> pa.RecordBatch:
    """Pack each text's distinct features into one row per feature range, with the label in the lowest bit."""
    texts = examples["text"]
    labels = examples["toxic"].to_numpy()
    tagged = []
    for row_slice in iter_slices(texts):
        features, text_indices = _deduplicate_features(
            *hashed_features(texts[row_slice])
        )
        tagged.append(features << 1 | labels[row_slice][text_indices])
    tagged = np.concatenate(tagged)
    tagged.sort()
    bounds = np.searchsorted(
        tagged, np.arange(1, num_ranges) * (2**_FEATURE_BITS // num_ranges) << 1
    )
    return pa.record_batch(
        {
            "range": np.arange(num_ranges),
            "tagged": list(map(_delta_encode, np.split(tagged, bounds))),
        }
    )


def _delta_encode(ascending: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress sorted integers. The deltas' high bytes are zero and compress well."""
    return zlib.compress(
        np.diff(ascending, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _delta_decode(encoded: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(encoded), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view(np.int64)
        .cumsum()
    )


def _select_features_in_range(
    encoded: pa.ChunkedArray, class_priors: np.ndarray
) -> pa.Table:
    """Select a range's features that occur in at least two texts and deviate from ``class_priors`` by a G-test."""
    tagged = np.concatenate([_delta_decode(blob) for blob in encoded.to_pylist()])
    tagged.sort()
    features = np.unique(tagged[1:][(tagged[1:] ^ tagged[:-1]) <= 1] >> 1)
    counts = np.diff(
        [np.searchsorted(tagged, (features << 1) + offset) for offset in range(3)],
        axis=0,
    )
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_priors * counts.sum(axis=0)))
    ).sum(axis=0)
    features, counts = (
        features[g_statistic > _CHI_SQUARE_THRESHOLD],
        counts[:, g_statistic > _CHI_SQUARE_THRESHOLD],
    )
    log_clean, log_toxic = np.log(counts / class_priors + _PRIOR_COUNT)
    return pa.table({"feature": features, "value": np.abs(log_toxic - log_clean)})


def _fit_shard(
    examples: pa.Table, features: np.ndarray, values: np.ndarray, ftrl: Ftrl
) -> pa.Table:
    """Train on one shard and return the bias and weights, omitting ``features`` absent from the shard."""
    examples = examples.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    labels = examples["toxic"].to_numpy()
    rows = _build_design_matrix(examples["text"].combine_chunks(), features)
    features = np.append(_BIAS_FEATURE, features)
    values = np.append(1.0, values)
    weights = ftrl.descend(rows, values, labels) * values
    observed_indices = np.flatnonzero(np.bincount(np.concatenate(rows)))
    return pa.table(
        {
            "feature": features[observed_indices],
            "weight": weights[observed_indices],
            "examples": np.full(len(observed_indices), len(labels)),
        }
    )


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> list[np.ndarray]:
    """Return each text's nonzero column indices. Column 0 is the bias, followed by ``features``."""
    rows = []
    for row_slice in iter_slices(texts):
        feature_indices, text_indices = _present(texts[row_slice], features)
        bounds = np.searchsorted(
            text_indices, np.arange(1, row_slice.stop - row_slice.start)
        )
        rows += [
            np.append(0, columns) for columns in np.split(feature_indices + 1, bounds)
        ]
    return rows


def _margins(
    texts: pa.Array, features: np.ndarray, weights: np.ndarray, bias: float
) -> pa.Array:
    feature_indices, text_indices = _present(texts, features)
    return pa.array(
        bias + np.bincount(text_indices, weights[feature_indices], len(texts))
    )
