"""Language identification with a convolutional network over UTF-8 bytes (after Kim, 2014).

Filters of several widths are convolved over a fixed-length window, max-pooled, and passed to a softmax layer
that outputs language probabilities. A text's probabilities are averaged over all its windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.frames import (
    get_unused_column_name,
    hash_to_unit_interval,
    text_or_empty,
)
from frostline.llm.learning import optimize_with_adam, take_bounded_sample, softmax
from frostline.llm.text import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
PADDING = 256

# Inference batch size, small enough for the activations to fit in the CPU cache.
_WINDOWS_AT_ONCE = 48


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters. Training uses one window each from up to `max_training_rows` texts, balanced by language."""

    max_training_rows: int = 16_000
    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class ByteConvNet:
    """Byte-level CNN. Kernels are indexed by (position, byte value, filter), so convolution is a sum of row lookups."""

    languages: tuple[str, ...]
    window: int
    kernels: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as `gradients`."""
        return [*self.kernels, self.filter_bias, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of language probabilities per window."""
        return softmax(self._pool(self._convolve(windows)) @ self.weights + self.bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        feature_maps = self._convolve(windows)
        pooled = self._pool(feature_maps)
        logit_grad = softmax(pooled @ self.weights + self.bias)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        pool_grad = (logit_grad @ self.weights.T) * (pooled > 0)

        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, grad in zip(
            kernel_grads,
            feature_maps,
            np.hsplit(pool_grad, len(kernel_grads)),
            strict=True,
        ):
            max_positions = feature_map.argmax(axis=0)
            filters = np.arange(kernel_grad.shape[2])
            for offset, offset_grad in enumerate(kernel_grad):
                np.add.at(
                    offset_grad,
                    (
                        np.take_along_axis(windows, max_positions + offset, axis=1),
                        filters,
                    ),
                    grad,
                )
        return [
            *kernel_grads,
            pool_grad.sum(axis=0),
            pooled.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def classify(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by byte count."""
        windows, offsets = split_byte_windows(
            *get_bytes_and_offsets(texts), self.window
        )
        batches = np.split(
            windows, range(_WINDOWS_AT_ONCE, len(windows), _WINDOWS_AT_ONCE)
        )
        n_bytes = np.maximum((windows != PADDING).sum(axis=1, keepdims=True), 1)
        scores = np.add.reduceat(
            np.vstack([self.probabilities(batch) for batch in batches]) * n_bytes,
            offsets[:-1],
        )
        return scores / scores.sum(axis=1, keepdims=True)

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        columns = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.kernels:
            n_positions = self.window - len(kernel) + 1
            feature_maps.append(kernel[0].take(columns[:n_positions], axis=0))
            for offset in range(1, len(kernel)):
                feature_maps[-1] += kernel[offset].take(
                    columns[offset : offset + n_positions], axis=0
                )
        return feature_maps

    def _pool(self, feature_maps: list[np.ndarray]) -> np.ndarray:
        return np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
            + self.filter_bias,
            0,
        )


def split_byte_windows(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into one or more padded rows of `window_size` bytes. Return the rows and each text's offset."""
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(np.maximum(-(-lengths // window_size), 1))
    windows = np.full(window_offsets[-1] * window_size, PADDING, np.uint16)
    windows[concat_ranges(window_offsets[:-1] * window_size, lengths)] = data
    return windows.reshape(-1, window_size), window_offsets


def train_network(
    excerpts: pa.Array, langs: list[str], settings: LanguageSettings
) -> ByteConvNet:
    """Train on each excerpt's first window. About half of each batch is randomly truncated to cover short texts."""
    windows, offsets = split_byte_windows(
        *get_bytes_and_offsets(excerpts), settings.window
    )
    windows = windows[offsets[:-1]]
    languages, labels = np.unique(np.array(langs, object), return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    n_features = len(settings.widths) * settings.filters

    def init_weights(*shape: int) -> np.ndarray:
        return 0.1 * rng.standard_normal(shape, np.float32)

    kernels = tuple(
        init_weights(width, PADDING + 1, settings.filters) for width in settings.widths
    )
    layers = (
        init_weights(n_features),
        init_weights(n_features, len(languages)),
        init_weights(len(languages)),
    )
    network = ByteConvNet(tuple(languages), settings.window, kernels, *layers)

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(windows), size=settings.batch_size)
        lengths = rng.integers(
            max(settings.widths), 2 * settings.window, size=(len(batch), 1)
        )
        return network.gradients(
            np.where(np.arange(settings.window) < lengths, windows[batch], PADDING),
            labels[batch],
        )

    optimize_with_adam(
        network.parameters, compute_gradients, settings.steps, settings.learning_rate
    )
    return network


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def fit_language_network(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> ByteConvNet | None:
    """Train on a bounded sample of documents with a `lang` and at least one letter. Return None if there are none."""
    labelled_df = docs.filter(F.col("lang").isNotNull() & _has_letter())
    counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    if not counts:
        return None

    quota = settings.max_training_rows / len(counts)
    downsample_factors = F.map_from_arrays(
        F.lit(list(counts)), F.lit([count / quota for count in counts.values()])
    )
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - settings.window, F.lit(1))
    )
    excerpts_df = labelled_df.select(
        "lang",
        F.substring("text", start, settings.window).alias("excerpt"),
        (
            hash_to_unit_interval("doc_id", "lang", "text")
            * downsample_factors[F.col("lang")]
        ).alias("draw"),
    )
    sample = take_bounded_sample(excerpts_df, settings.max_training_rows).toArrow()
    return (
        train_network(
            sample["excerpt"].combine_chunks(), sample["lang"].to_pylist(), settings
        )
        if sample
        else None
    )


def identify_languages(docs: DataFrame, network: ByteConvNet | None) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, based only on each row's full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if `network` is None.
    Ties are broken alphabetically. Duplicate rows and null ids need no special handling.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = network.classify(texts)
        languages = pa.array(network.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, probabilities.max(axis=1)], ["lang", "score"]
        )

    pred_col = get_unused_column_name(docs, "guess")
    pred_df = docs.withColumn(
        pred_col,
        F.when(
            _has_letter(), map_texts(predict, "struct<lang: string, score: double>")
        ),
    )
    output_cols = {
        "lang_pred": F.coalesce(F.col(pred_col)["lang"], F.lit(UNDETERMINED)),
        "score": F.coalesce(F.col(pred_col)["score"], F.lit(0.0)),
    }
    return pred_df.withColumns(output_cols).drop(pred_col)
