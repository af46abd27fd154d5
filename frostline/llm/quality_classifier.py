"""A quality classifier built on random-indexing word vectors (Kanerva et al., 2000).

Every word has a sparse random index vector, and its word vector is the sum of the index vectors of its
neighbours over the whole corpus. A document's word vectors are pooled and fed to a two-layer network, whose
output is calibrated by temperature scaling (Guo et al., 2017).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    hash_to_unit_interval,
)
from frostline.llm.learning import (
    count_over_corpus,
    optimize_with_adam,
    take_bounded_sample,
)
from frostline.llm.text import hash_words, map_texts, split_words

# A word's shape is the pair of classes of its first and last bytes. Bytes outside these classes count as symbols.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789.,",
)
_CLASS_OF = np.array(
    [
        sum(n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ]
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_INDEX_SIGNS = (1, -1, 1, -1)
_WORDS_AT_ONCE = 2_048
_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for the quality classifier.

    Word vectors are fitted on all documents, but the network uses at most `max_training_rows` labelled ones.
    A `calibration_share` fraction of those is held out to calibrate the temperature.
    """

    max_training_rows: int = 20_000
    calibration_share: float = 0.2
    slots_per_shape: int = 2_048
    dimensions: int = 64
    hidden_units: int = 32
    steps: int = 1_500
    batch_size: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 0.002
    seed: int = 0


def hash_words_to_slots(texts: pa.Array, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's slot in a table of `n_slots` vectors, and each text's offset into the words.

    The table size is independent of the vocabulary. Hash collisions occur only between words of the same shape.
    """
    words = split_words(texts, fold_case=False)
    shapes = (
        _CLASS_OF[words.data[words.starts]] * _N_CLASSES
        + _CLASS_OF[words.data[words.ends - 1]]
    )
    slots_per_shape = n_slots // _N_CLASSES**2
    return (
        shapes * slots_per_shape + (hash_words(words) % slots_per_shape).view(np.int64),
        words.offsets,
    )


def fit_word_vectors(
    docs: DataFrame, settings: ClassifierSettings = ClassifierSettings()
) -> np.ndarray:
    """Fit a unit vector per slot by summing its index vector and those of its left and right neighbours in `docs`."""
    shape = (_N_CLASSES**2 * settings.slots_per_shape, settings.dimensions)
    nonzero_dims = (
        np.random.default_rng(settings.seed)
        .random(shape)
        .argsort(axis=1)
        .T[: len(_INDEX_SIGNS)]
        .astype(np.int16)
    )

    def add_neighbours(texts: pa.Array, sums: np.ndarray) -> None:
        slots, offsets = hash_words_to_slots(texts, len(sums))
        has_previous = np.ones(len(slots) + 1, bool)
        has_previous[offsets] = False
        left = slots[has_previous[1:]]
        right = slots[has_previous[:-1]]
        for row_offsets, neighbours in (
            (left * shape[1], right),
            (right * shape[1], left),
        ):
            for dims, sign in zip(nonzero_dims, _INDEX_SIGNS, strict=True):
                np.add.at(sums.ravel(), row_offsets + dims.take(neighbours), sign)

    vectors = count_over_corpus(docs, shape, add_neighbours).astype(np.float32)
    vectors[np.arange(shape[0])[:, None], nonzero_dims.T] += _INDEX_SIGNS
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return features per text: mean word vector, dispersion, similarity of adjacent words and log word count."""
    slots, offsets = hash_words_to_slots(texts, len(vectors))
    sums = np.zeros((len(texts), vectors.shape[1]))
    similarity_sums = np.zeros(len(texts))
    for row, (text_start, text_end) in enumerate(
        zip(offsets.tolist(), offsets[1:].tolist())
    ):
        for start in range(text_start, text_end, _WORDS_AT_ONCE):
            batch = vectors.take(
                slots[start : min(text_end, start + _WORDS_AT_ONCE + 1)], axis=0
            )
            sums[row] += batch[:_WORDS_AT_ONCE].sum(axis=0)
            similarity_sums[row] += np.einsum("ij,ij", batch[:-1], batch[1:])
    counts = np.diff(offsets)
    means = sums / np.maximum(counts, 1)[:, None]
    sq_norms = (means * means).sum(axis=1)
    return np.column_stack(
        [
            means,
            1 - sq_norms,
            similarity_sums / np.maximum(counts - 1, 1) - sq_norms,
            np.log1p(counts),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class TwoLayerNetwork:
    """A binary classifier with standardised inputs, a ReLU hidden layer, a linear output and temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as `gradients`."""
        return [self.hidden_weights, self.hidden_bias, self.weights, self.bias]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return self._hidden(features) @ self.weights + self.bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, decay: float
    ) -> list[np.ndarray]:
        """Return gradients of the mean cross-entropy plus an L2 penalty of `decay / 2` times the squared weights."""
        hidden = self._hidden(features)
        logit_grad = (_sigmoid(hidden @ self.weights + self.bias) - labels) / len(
            labels
        )
        hidden_grad = np.outer(logit_grad, self.weights) * (hidden > 0)
        return [
            ((features - self.centre) / self.scale).T @ hidden_grad
            + decay * self.hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + decay * self.weights,
            logit_grad.sum(keepdims=True),
        ]

    def _hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy. Platt's soft targets keep it finite at 100% accuracy."""
    if len(labels) == 0:
        return 1.0
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def train_network(
    features: np.ndarray, labels: np.ndarray, settings: ClassifierSettings
) -> TwoLayerNetwork:
    """Train the network, holding out the leading rows for temperature calibration.

    Rows must already be in random order. With no rows, the network always predicts 0.5.
    """
    rng = np.random.default_rng(settings.seed)
    n_inputs = features.shape[1]
    n_hidden = settings.hidden_units
    params = (
        rng.normal(0, n_inputs**-0.5, (n_inputs, n_hidden)),
        np.zeros(n_hidden),
        np.zeros(n_hidden),
        np.zeros(1),
    )
    if len(labels) == 0:
        return TwoLayerNetwork(np.zeros(n_inputs), np.ones(n_inputs), *params)
    network = TwoLayerNetwork(
        features.mean(axis=0), features.std(axis=0) + 1e-3, *params
    )
    n_holdout = int(len(labels) * settings.calibration_share)

    def compute_batch_gradients() -> list[np.ndarray]:
        batch = rng.integers(n_holdout, len(labels), size=settings.batch_size)
        return network.gradients(features[batch], labels[batch], settings.weight_decay)

    optimize_with_adam(
        network.parameters,
        compute_batch_gradients,
        settings.steps,
        settings.learning_rate,
    )
    return replace(
        network,
        temperature=calibrate_temperature(
            network.logits(features[:n_holdout]), labels[:n_holdout]
        ),
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: a word vector table sized by the settings (8 MB by default) and its scoring network."""

    vectors: np.ndarray
    network: TwoLayerNetwork


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Fit word vectors on all `docs`, and train the network on a bounded sample of `labels` (`doc_id`, `quality`).

    Labels other than 0 and 1, or with no matching document, are ignored. With no valid labels, every score is 0.5.
    """
    vectors = fit_word_vectors(docs, settings)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
    texts = select_id_and_text(docs)
    max_rows = settings.max_training_rows

    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = take_bounded_sample(
        valid_labels.withColumn(
            "draw",
            hash_to_unit_interval("doc_id", "quality")
            * (valid_labels.count() / max_rows),
        ),
        max_rows,
    )
    pooled = map_texts(
        lambda batch: pa.array(list(pool_word_vectors(batch, vectors_bc.value))),
        "array<double>",
    )
    examples = texts.join(
        broadcast_if_small(sampled_labels, max_rows), "doc_id"
    ).select("draw", "quality", pooled.alias("pooled"))
    sample = (
        examples.groupBy("draw", "quality")
        .agg(F.min("pooled").alias("pooled"))
        .toArrow()
        .sort_by("draw")
    )

    n_inputs = pool_word_vectors(pa.array([""]), vectors).shape[1]
    features = (
        sample["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, n_inputs)
    )
    return QualityClassifier(
        vectors, train_network(features, sample["quality"].to_numpy(), settings)
    )


def _build_score_column(docs: DataFrame, classifier: QualityClassifier) -> Column:
    vectors_bc = docs.sparkSession.sparkContext.broadcast(classifier.vectors)
    network = classifier.network
    return map_texts(
        lambda texts: pa.array(
            network.probabilities(pool_word_vectors(texts, vectors_bc.value))
        ),
        "double",
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score` >= 0.5 and 0 otherwise.

    The score depends only on the row's full text, so duplicate rows and null ids need no special handling.
    Null texts and texts with no words are scored as the zero vector.
    """
    scored = docs.withColumn("score", _build_score_column(docs, classifier))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return docs.filter(_build_score_column(docs, classifier) >= min_score)
