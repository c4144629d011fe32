"""Toxicity scoring with a recurrent neural network over overlapping sliding windows of a text.

Each word's hashed embedding is concatenated with the mean of its character n-gram embeddings, so
the model generalises to unseen spellings and inflections of an insult. A text's score is the
maximum over its windows. Labels are per document, so training backpropagates only through the
highest-scoring window.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.frames import create_local_df
from hoplake.llm import recurrent
from hoplake.llm.batches import (
    as_bytes,
    code_points,
    chunk_at_whitespace,
    extend_hashes,
    positions_within_runs,
    batch_by_size,
)
from hoplake.llm.columns import with_struct_fields
from hoplake.llm.recurrent import Weights
from hoplake.scratch import materialize, scratch_scope

_BATCH_BYTES = 2**19
_NGRAM_LENGTHS = (3, 5, 7)
_PUNCTUATION_PATTERN = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions and sliding window settings. ``window`` and ``stride`` are in words."""

    window: int = 32
    stride: int = 24
    bits: int = 19
    embedding: int = 4
    hidden: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError(
                "windows must overlap: the stride lies between 0 and the window"
            )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``sample_docs`` and ``sample_bytes`` cap the sample per label.

    ``word_dropout`` masks whole-word embeddings, so the network also learns to classify from
    character n-grams alone. ``noise`` is added to all inputs to reduce overfitting.
    """

    sample_docs: int = 2500
    sample_bytes: int = 12 * 2**20
    steps: int = 200
    batch_docs: int = 16
    rate: float = 0.03
    embedding_rate: float = 0.1
    word_dropout: float = 0.1
    noise: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    network: NetworkConfig
    weights: Weights


class _WindowBatch(NamedTuple):
    """A batch of windows. ``numbers`` is a (step, window) index into ``words``; -1 is padding."""

    rows: np.ndarray
    numbers: np.ndarray
    words: list[str]


class _Features(NamedTuple):
    """Hash buckets of words and of the n-grams at each character. ``starts`` holds word offsets."""

    words: np.ndarray
    ngrams: np.ndarray
    starts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=self.ngrams.shape[1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    network: NetworkConfig = NetworkConfig(),
    training: TrainingConfig = TrainingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on a bounded sample of deduplicated, untruncated texts, weighting both classes equally.

    Blank texts and labels other than 0 and 1 are ignored. If a class is missing, the model is
    constant: it predicts the only observed class for every non-blank text, or 0 if there is none.
    """
    with scratch_scope(docs.sparkSession):
        non_toxic, toxic = _sample_training_texts(
            docs.select(doc_id, text).toDF("doc_id", "text"),
            labels.select(doc_id, F.col(label).cast("int")).toDF("doc_id", "label"),
            training,
        )
    return ToxicityModel(network, fit(non_toxic, toxic, network, training))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the maximum window score (0 to 1) over each full text. Blank texts score 0."""
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    network = model.network

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        max_logits = np.full(len(texts), -np.inf)
        for windows in _iter_window_batches(as_bytes(texts), network):
            np.maximum.at(
                max_logits,
                windows.rows,
                _compute_logits(weights.value, windows, network),
            )
        return pa.array(recurrent.sigmoid(max_logits))

    return with_struct_fields(docs, F.struct(score(text).alias("score")), ["score"])


def fit(
    non_toxic: Sequence[bytes],
    toxic: Sequence[bytes],
    network: NetworkConfig,
    training: TrainingConfig,
) -> Weights:
    """Minimise cross-entropy on each text's top-scoring window, using class-balanced batches."""
    rng = np.random.default_rng(training.seed)
    dense = recurrent.init_weights(2 * network.embedding, network.hidden, rng)
    shape = 2**network.bits, network.embedding
    tables = {name: rng.normal(0, 0.01, shape) for name in ("words", "ngrams")}
    weights = dense | {name: table.astype(np.float32) for name, table in tables.items()}
    if not (non_toxic and toxic):
        weights["output"][:], weights["output_bias"][:] = 0, 4 if toxic else -4
        return weights

    weights["words"][:, 0], weights["ngrams"][:, 0] = _compute_log_odds(
        non_toxic, toxic, network
    )
    optimizer = recurrent.Adam(dense)
    docs_per_class = training.batch_docs // 2
    for step in range(training.steps):
        batch = [
            texts[index]
            for texts in (non_toxic, toxic)
            for index in rng.integers(len(texts), size=docs_per_class)
        ]
        (top_windows,) = _iter_window_batches(
            _find_most_toxic_passages(weights, batch, network), network, np.inf
        )
        features = _extract_features(top_windows.words, network)
        embeddings = _embed(weights, features)
        keep_mask = np.ones_like(embeddings)
        keep_mask[
            rng.random(len(embeddings)) < training.word_dropout, : network.embedding
        ] = 0
        inputs = (
            embeddings * keep_mask + rng.normal(0, training.noise, embeddings.shape)
        )[top_windows.numbers]
        logits, backward = recurrent.logits_with_backward(
            weights, inputs.mT, top_windows.numbers >= 0
        )
        errors = recurrent.sigmoid(logits) - (top_windows.rows >= docs_per_class)
        gradients, d_inputs = backward(errors / len(batch))
        lr_decay = 1 - step / training.steps
        optimizer.step(gradients, training.rate * lr_decay)
        updates = np.zeros_like(embeddings)
        np.add.at(
            updates,
            top_windows.numbers,
            -training.embedding_rate * lr_decay * d_inputs.mT,
        )
        _update_embeddings(weights, features, (updates * keep_mask)[:-1])
    return weights


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> list[list[bytes]]:
    """Sample texts for labels 0 and 1 in seeded hash order, within the document and byte limits."""
    sample_hash = F.xxhash64(F.lit(training.seed), "doc_id")
    ids = docs.select("doc_id").distinct()
    labelled_ids = labels.distinct().join(ids, "doc_id").withColumn("draw", sample_hash)
    sampled_ids = [
        labelled_ids.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(training.sample_docs)
        for label in (0, 1)
    ]
    texts = materialize(
        docs.join(F.broadcast(sampled_ids[0].union(sampled_ids[1])), "doc_id")
        .filter(F.col("text").rlike(r"\S"))
        .groupBy("label", "text")
        .agg(F.min(F.xxhash64("draw", "label", "text")).alias("draw"))
    )
    sizes = texts.select("draw", "label", F.octet_length("text")).orderBy("draw")
    remaining_bytes = [training.sample_bytes] * 2
    selected_hashes = []
    for text_hash, label, size in sizes.take(2 * training.sample_docs):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append([text_hash])
    selected_df = F.broadcast(
        create_local_df(docs.sparkSession, selected_hashes, texts.select("draw").schema)
    )
    sample = texts.join(selected_df, "draw").toArrow().sort_by("draw")
    return [
        list(as_bytes(sample.filter(pc.field("label") == label)["text"]))
        for label in (0, 1)
    ]


def _iter_window_batches(
    texts: Iterable[bytes], network: NetworkConfig, batch_bytes: float = _BATCH_BYTES
) -> Iterator[_WindowBatch]:
    """Yield all sliding windows in batches. Each text's last window is aligned to its end."""
    chunks = (
        (row, chunk)
        for row, text in enumerate(texts)
        for chunk in _iter_overlapping_chunks(text, network)
    )
    padding = 4 * network.window
    for batch in batch_by_size(
        chunks, lambda chunk: len(chunk[1]) + padding, batch_bytes
    ):
        rows, contents = zip(*batch, strict=True)
        decoded = pa.array([content.decode(errors="replace") for content in contents])
        token_lists = pc.ascii_split_whitespace(pc.utf8_lower(decoded))
        tokens = token_lists.flatten().dictionary_encode()
        stripped = pc.replace_substring_regex(
            tokens.dictionary, _PUNCTUATION_PATTERN, ""
        ).dictionary_encode()
        token_ids = np.append(stripped.indices.take(tokens.indices), -1)

        offsets = token_lists.offsets.to_numpy()
        max_starts = np.maximum(np.diff(offsets) - network.window, 0)
        window_counts = -(-max_starts // network.stride) + 1
        chunk_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[chunk_ids] + np.minimum(
            positions_within_runs(window_counts) * network.stride, max_starts[chunk_ids]
        )
        positions = starts + np.arange(network.window)[:, None]
        padded_ids = token_ids[
            np.where(positions < offsets[chunk_ids + 1], positions, -1)
        ]
        yield _WindowBatch(
            np.array(rows)[chunk_ids],
            padded_ids,
            stripped.dictionary.to_numpy(False).tolist(),
        )


def _iter_overlapping_chunks(text: bytes, network: NetworkConfig) -> Iterator[bytes]:
    """Split a long text into chunks, each starting with the last window of the previous chunk."""
    overlap = []
    for chunk in chunk_at_whitespace(text, _BATCH_BYTES):
        if chunk := chunk.strip():
            chunk = b" ".join([*overlap, chunk])
            yield chunk
            overlap = chunk.rsplit(None, network.window)[-network.window :]


def _extract_features(words: Sequence[str], network: NetworkConfig) -> _Features:
    delimited = code_points("<" + "><".join(words) + ">" * max(_NGRAM_LENGTHS))
    size = len(delimited) - max(_NGRAM_LENGTHS) + 1
    ngrams = []
    hashes = np.ones(size, np.uint32)
    is_in_word = np.ones(size, bool)
    for offset in range(max(_NGRAM_LENGTHS)):
        codes = delimited[offset : offset + size]
        hashes = extend_hashes(hashes, codes * is_in_word)
        is_in_word &= codes != ord(">")
        if offset + 1 in _NGRAM_LENGTHS:
            ngrams.append(hashes >> (32 - network.bits))
    word_hashes = np.fromiter(
        map(zlib.crc32, map(str.encode, words)), np.uint32, len(words)
    )
    starts = np.flatnonzero(delimited == ord("<"))
    return _Features(word_hashes >> (32 - network.bits), np.array(ngrams), starts)


def _embed(weights: Weights, features: _Features) -> np.ndarray:
    """Return one input vector per word, followed by a zero vector for padding."""
    char_embeddings = weights["ngrams"].take(features.ngrams, axis=0).sum(0)
    subword_embeddings = np.add.reduceat(char_embeddings, features.starts)
    subword_embeddings /= features.lengths[:, None]
    return np.pad(
        np.hstack([weights["words"][features.words], subword_embeddings]),
        [(0, 1), (0, 0)],
    )


def _update_embeddings(
    weights: Weights, features: _Features, updates: np.ndarray
) -> None:
    """Apply each word's update in place to its word and n-gram hash buckets."""
    word_updates, subword_updates = np.hsplit(updates, 2)
    np.add.at(weights["words"], features.words, word_updates)
    char_updates = np.repeat(
        subword_updates / features.lengths[:, None], features.lengths, axis=0
    )
    for buckets in features.ngrams:
        np.add.at(weights["ngrams"], buckets, char_updates)


def _compute_logits(
    weights: Weights, windows: _WindowBatch, network: NetworkConfig
) -> np.ndarray:
    inputs = _embed(weights, _extract_features(windows.words, network)).take(
        windows.numbers, axis=0
    )
    return recurrent.logits(
        weights, np.ascontiguousarray(inputs.mT), windows.numbers >= 0
    )


def _find_most_toxic_passages(
    weights: Weights, texts: Sequence[bytes], network: NetworkConfig
) -> list[bytes]:
    top_passages = [(-np.inf, b"")] * len(texts)
    for windows in _iter_window_batches(texts, network):
        logits = _compute_logits(weights, windows, network)
        for row in np.unique(windows.rows):
            top_index = np.argmax(np.where(windows.rows == row, logits, -np.inf))
            token_ids = windows.numbers[:, top_index]
            words = (
                windows.words[token_id] or "-" for token_id in token_ids[token_ids >= 0]
            )
            top_passages[row] = max(
                top_passages[row], (logits[top_index], " ".join(words).encode())
            )
    return [passage for _, passage in top_passages]


def _compute_log_odds(
    non_toxic: Sequence[bytes], toxic: Sequence[bytes], network: NetworkConfig
) -> np.ndarray:
    """Compute toxic vs. non-toxic log odds per word and n-gram to initialise the embeddings.

    Each ratio is weighted by its likelihood, corrected for the number of buckets tested. With
    random initialisation, the network would overfit to rare words in the few toxic texts.
    """
    counts = np.zeros((2, 2, 2**network.bits), np.float32)
    for class_counts, texts in zip(counts, (non_toxic, toxic), strict=True):
        for windows in _iter_window_batches(texts, network):
            features = _extract_features(windows.words, network)
            lengths = features.lengths
            for padded_ids in np.hsplit(
                windows.numbers, np.flatnonzero(np.diff(windows.rows)) + 1
            ):
                token_ids = padded_ids[padded_ids >= 0]
                starts = np.repeat(features.starts[token_ids], lengths[token_ids])
                positions = starts + positions_within_runs(lengths[token_ids])
                class_counts[0, features.words[token_ids]] += 1
                class_counts[1, features.ngrams[:, positions]] += 1

    class_totals = counts.sum(-1, keepdims=True)
    expected = counts.sum(0) * class_totals / class_totals.sum(0)
    log_likelihood = (counts * np.log((counts + 1e-9) / (expected + 1e-9))).sum(0)
    non_toxic_log_prob, toxic_log_prob = np.log((counts + 0.5) / class_totals)
    confidence = recurrent.sigmoid(
        log_likelihood - np.log(np.count_nonzero(counts.sum(0)))
    )
    return confidence * np.maximum(toxic_log_prob - non_toxic_log_prob, 0)
