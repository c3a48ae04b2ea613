"""A text-quality classifier based on two compression dictionaries.

One Zstandard dictionary is trained on good text and one on bad. A text is compressed with each, and
the difference in compression ratio indicates which class it resembles. A logistic regression,
fitted on texts held out from dictionary training, converts that margin into a probability. Both
dictionaries compress highly repetitive text equally well, so the features also include the
compression ratio with the better dictionary and with no dictionary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from martwright.llm.frames import broadcast, apply_text_udf, workspace
from martwright.operators.frames import project, summarize

# Texts are compressed in segments, since in a long frame the text itself outweighs the dictionary.
SEGMENT_BYTES = 1024
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
# Frame overhead, and a smoothing length that shrinks the features of very short texts toward zero.
_FRAME_OVERHEAD_BYTES = 9
_DAMPING_BYTES = 64
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) dictionaries, plus the intercept and weights for the margin and ratios."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is good, and ``predicted``, 1 if >= 0.5.

        Rows are scored independently on their full text, without a shuffle, so duplicate rows and
        null ids pass through. Null text is treated as empty; it has zero margin and is scored by
        the intercept alone. Existing columns with either output name are replaced.
        """
        scored = docs.withColumn("score", self._score(docs.sparkSession))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``score`` predicts to be good, leaving the columns unchanged."""
        return docs.where(self._score(docs.sparkSession) >= 0.5)

    def _score(self, spark: SparkSession) -> Column:
        broadcast_model = broadcast(spark, self)
        return apply_text_udf(
            lambda texts: pa.array(broadcast_model.value.predict(texts.to_pylist())),
            "double",
        )

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return the quality score of each UTF-8 encoded text."""
        return _sigmoid(_extract_features(self.dictionaries, texts) @ self.weights)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 16 << 20,
    dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    Training uses a sample, selected by a hash of the id, of at most ``sample_rows`` full texts and
    ``sample_bytes`` bytes. Null, invalid and conflicting labels are ignored, and duplicates count
    once. With fewer than two classes, every text is scored as the smoothed fraction of good
    labels, which is 0.5 if there are no labels.
    """
    texts, is_good = _sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    if is_good.all() or not is_good.any():
        odds = (is_good.sum() + 1) / ((~is_good).sum() + 1)
        return QualityModel((b"", b""), (float(np.log(odds)), 0.0, 0.0, 0.0))

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        bad_texts = texts[train_mask & ~is_good]
        good_texts = texts[train_mask & is_good]
        return _train_dictionary(bad_texts, dictionary_bytes), _train_dictionary(
            good_texts, dictionary_bytes
        )

    folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % _NUM_FOLDS
    features = np.empty((len(texts), 4))
    for fold in np.unique(folds):
        features[folds == fold] = _extract_features(
            train_dictionaries(folds != fold), texts[folds == fold]
        )
    return QualityModel(
        train_dictionaries(folds >= 0), tuple(_calibrate(features, is_good).tolist())
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, row_limit: int, byte_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    valid_labels = labels.select("doc_id", "quality").where(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    consistent_labels = summarize(valid_labels, "doc_id", good="avg(quality)").where(
        "good IN (0, 1)"
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        row_limit
    )
    with workspace(docs.sparkSession, "quality-sample") as store:
        joined = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        # Deduplicate by content so that training texts do not leak into the calibration folds.
        keyed = project(
            joined,
            "good",
            text="binary(coalesce(text, ''))",
            key="xxhash64(text, good)",
        )
        sample = store(keyed.dropDuplicates(["key"]))
        selected_keys = []
        for key, size in (
            project(sample, "key", "length(text)").orderBy("key").take(row_limit)
        ):
            if size <= byte_limit:
                byte_limit -= size
                selected_keys.append(f"{key}L")
        rows = (
            sample.where(f"key IN ({', '.join(selected_keys) or 'NULL'})")
            .toArrow()
            .sort_by("key")
        )
    return np.array(rows["text"].to_pylist(), object), rows["good"].to_numpy() == 1


def _split_text(text: bytes) -> list[bytes]:
    count = -(-len(text) // SEGMENT_BYTES)
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


def _train_dictionary(texts: np.ndarray, size: int) -> bytes:
    segments = [segment for text in texts for segment in _split_text(text)]
    # Training needs several samples; with too little data, use the raw text as the dictionary.
    if len(segments) < 8 or sum(map(len, segments)) < 4 * SEGMENT_BYTES:
        return b"".join(segments)
    dictionary = zstandard.train_dictionary(
        size, segments, k=256, d=8, level=_COMPRESSION_LEVEL, split_point=1.0
    )
    return dictionary.as_bytes()


def _extract_features(
    dictionaries: tuple[bytes, bytes], texts: list[bytes]
) -> np.ndarray:
    """Return per text a bias term, the good dictionary's margin and two compression ratios - 0.5."""
    segments_by_text = [_split_text(text) for text in texts]
    sizes = []
    for dictionary in (*dictionaries, b""):
        compress = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        sizes.append(
            [
                sum(len(compress(s)) - _FRAME_OVERHEAD_BYTES for s in segments)
                for segments in segments_by_text
            ]
        )
    smoothed_lengths = np.array([len(text) for text in texts]) + _DAMPING_BYTES
    bad_ratio, good_ratio, baseline_ratio = (
        np.array(sizes) + _DAMPING_BYTES / 2
    ) / smoothed_lengths - 0.5
    return np.column_stack(
        [
            np.ones(len(texts)),
            bad_ratio - good_ratio,
            np.minimum(bad_ratio, good_ratio),
            baseline_ratio,
        ]
    )


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit Platt scaling by Newton's method. Label smoothing keeps it finite on separable data."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    scale = np.sqrt((features**2).mean(axis=0)).clip(min=1e-3)
    inputs = features / scale
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return weights / scale


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
