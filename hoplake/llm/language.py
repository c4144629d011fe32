"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. Each task pre-aggregates its counts, so only a
table of languages by hash buckets is shuffled, and that table is the model. Scoring multiplies the
sparse counts of a batch of texts by the broadcast matrix of log-probabilities.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hoplake.frames import unique_column_name
from hoplake.llm.batches import as_strings, code_points, extend_hashes, batch_by_size
from hoplake.llm.columns import with_struct_fields
from hoplake.operators.joins import join_summary

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "familiarity": pa.float64()}
)


class SparseCounts(NamedTuple):
    """A sparse text-by-bucket count matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the n-grams of 1 to ``longest`` characters within words into ``2 ** bits`` buckets.

    Hashing is case-insensitive, and a word boundary counts as a character. ``portion`` is the
    chunk size in characters; it affects memory usage but not the result.
    """

    longest: int = 4
    bits: int = 17
    portion: int = 2**17

    def count(self, texts: Iterable[str]) -> Iterator[SparseCounts]:
        """Yield partial sparse n-gram counts that sum to the counts of the full texts."""
        chunks = (
            (row, padded[start : start + self.portion + self.longest - 1])
            for row, padded in enumerate(f" {text} " for text in texts)
            for start in range(0, len(padded), self.portion)
        )
        for batch in batch_by_size(chunks, lambda chunk: len(chunk[1]), self.portion):
            yield self._count_pieces(*zip(*batch, strict=True))

    def _count_pieces(
        self, rows: tuple[int, ...], chunks: tuple[str, ...]
    ) -> SparseCounts:
        lengths = np.array([len(chunk) for chunk in chunks])
        size = lengths.sum()
        codes = _normalize_letters(code_points("".join(chunks) + " " * self.longest))
        is_letter = codes != 0
        # The end of a chunk overlaps the next chunk, which counts the n-grams that start there.
        num_starts = np.minimum(lengths, self.portion)
        is_start = np.repeat(
            [True, False] * len(num_starts),
            np.column_stack([num_starts, lengths - num_starts]).ravel(),
        )
        key_type = np.min_scalar_type(len(chunks) << self.bits)
        chunk_prefixes = np.repeat(
            np.arange(len(chunks), dtype=key_type) << self.bits, lengths
        )

        keys = []
        hashes = np.ones(size, np.uint32)
        is_within_word = is_start
        for offset in range(self.longest):
            hashes = extend_hashes(hashes, codes[offset : offset + size])
            if offset < 2:
                is_ngram = is_start & (
                    is_letter[:size] | is_letter[offset : offset + size]
                )
            else:
                is_ngram = is_within_word = (
                    is_within_word & is_letter[offset - 1 : offset - 1 + size]
                )
            keys.append((chunk_prefixes | hashes >> (32 - self.bits))[is_ngram])
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return SparseCounts(
            np.array(rows)[unique_keys >> self.bits],
            unique_keys & (2**self.bits - 1),
            counts,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``log_likelihoods`` and ``is_seen`` have shape (buckets, languages)."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    is_seen: np.ndarray


class _LanguageCounts(NamedTuple):
    """Per-language document counts (``sizes``) and n-gram ``counts`` with one row per bucket."""

    languages: tuple[str, ...]
    sizes: np.ndarray
    counts: np.ndarray


def train_language_model(
    docs: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 1e-7,
    max_languages: int = 256,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a model on all labelled rows whose text contains at least one letter.

    ``smoothing`` is added to each n-gram's probability. Unlike a pseudo-count, it doesn't favour
    low-resource languages. More than ``max_languages`` distinct labels raise a ``ValueError``,
    which bounds the model size at five bytes per language per bucket.
    """
    return _fit(
        hasher,
        _count_ngrams_by_language(docs, hasher, max_languages, text, label),
        smoothing,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each full text's most likely language as ``lang_pred`` and its probability as ``score``.

    ``familiarity`` is the fraction of the text's n-grams seen in training for that language, and is
    low for languages unknown to the model. Ties are broken by language name. A text with no
    letters, or any text if the model has no languages, gets ``und`` with both metrics set to 0.
    """
    return with_struct_fields(
        docs, _predict_language(docs, model, text), _PREDICTION_TYPE.names
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    min_familiarity: float = 0.3,
    text: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Keep rows whose prediction meets both thresholds, setting ``label`` to the predicted language.

    A model with no languages cannot score texts, so it only drops rows that contain no letters.
    """
    if not model.languages:
        return docs.where(_has_letter(F.col(text)))
    return _filter_confident_predictions(
        docs, _predict_language(docs, model, text), min_score, min_familiarity, label
    )


def filter_by_leave_one_out_confidence(
    docs: DataFrame,
    min_score: float = 0.65,
    min_familiarity: float = 0.3,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 1e-7,
    max_languages: int = 256,
    text: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Filter like ``filter_by_language_confidence``, scoring each text against the rest of ``docs``.

    A text and its exact duplicates are subtracted from the counts to prevent label leakage. The
    exception is a language's only text, since that language has no other training data.

    An n-gram is familiar if its probability exceeds ``smoothing``. A nonzero count is not enough,
    since noisy n-grams in a large corpus hash into most buckets.
    """
    language_counts = _count_ngrams_by_language(
        docs, hasher, max_languages, text, label
    )
    if not language_counts.languages:
        return docs.where(_has_letter(F.col(text)))
    hash_col = unique_column_name("text_hash", docs)
    counts_col = unique_column_name("repeats", docs)
    label_matches = [
        F.col(label).cast("string").eqNullSafe(name)
        for name in language_counts.languages
    ]
    hashed_df = docs.withColumn(hash_col, F.xxhash64(text))
    duplicate_counts_df = hashed_df.groupBy(hash_col).agg(
        F.when(F.count("*") > 1, F.array(*map(F.count_if, label_matches))).alias(
            counts_col
        )
    )
    joined_df = join_summary(
        hashed_df, duplicate_counts_df.dropna(), [hash_col], "left"
    )
    occurrences = F.coalesce(counts_col, F.array(*label_matches).cast("array<long>"))
    prediction = _predict_leave_one_out(
        docs, hasher, language_counts, smoothing, text, occurrences
    )
    return _filter_confident_predictions(
        joined_df, prediction, min_score, min_familiarity, label
    ).drop(hash_col, counts_col)


def _count_ngrams_by_language(
    docs: DataFrame, hasher: NgramHasher, max_languages: int, text: str, label: str
) -> _LanguageCounts:
    labelled_df = docs.select(F.col(label).cast("string"), text).toDF("label", "text")
    labelled_df = labelled_df.where(
        F.col("label").isNotNull() & _has_letter(F.col("text"))
    )
    doc_counts = dict(labelled_df.groupBy("label").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"the column {label} names more than {max_languages} languages"
        )
    languages = tuple(sorted(doc_counts))
    bucket_count = 2**hasher.bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(bucket_count, np.int64))
        for batch in batches:
            for name in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], name))
                for _, buckets, counts in hasher.count(as_strings(texts)):
                    np.add.at(totals[languages.index(name.as_py())], buckets, counts)
        for language_idx, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {"cell": nonzero * len(languages) + language_idx, "n": total[nonzero]}
            )

    grouped_cells = labelled_df.mapInArrow(count_ngrams, "cell long, n long").groupBy(
        "cell"
    )
    cell_counts = grouped_cells.agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((bucket_count, len(languages)))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return _LanguageCounts(
        languages, np.array([doc_counts[name] for name in languages]), counts
    )


def _fit(
    hasher: NgramHasher, language_counts: _LanguageCounts, smoothing: float
) -> LanguageModel:
    languages, doc_counts, counts = language_counts
    log_likelihoods = np.log(counts / np.maximum(counts.sum(0), 1) + smoothing).astype(
        np.float32
    )
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(hasher, languages, log_priors, log_likelihoods, counts > 0)


def _filter_confident_predictions(
    docs: DataFrame,
    prediction: Column,
    min_score: float,
    min_familiarity: float,
    label: str,
) -> DataFrame:
    temp_col = unique_column_name("prediction", docs)
    result = F.col(temp_col)
    return (
        with_struct_fields(docs, F.struct(prediction.alias(temp_col)), [temp_col])
        .where(result["lang_pred"] != UNDETERMINED)
        .where(
            (result["score"] >= min_score) & (result["familiarity"] >= min_familiarity)
        )
        .withColumn(label, result["lang_pred"])
        .drop(temp_col)
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    broadcast_matrices = docs.sparkSession.sparkContext.broadcast(
        (model.log_likelihoods, model.is_seen)
    )
    hasher = model.hasher
    languages = model.languages
    log_priors = model.log_priors

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        if not languages:
            return pa.array([(UNDETERMINED, 0.0, 0.0)] * len(texts), _PREDICTION_TYPE)
        sums = _multiply_sparse_counts(hasher, texts, *broadcast_matrices.value)
        return _select_top_language(hasher, languages, texts, log_priors, *sums)

    return predict(text)


def _predict_leave_one_out(
    docs: DataFrame,
    hasher: NgramHasher,
    language_counts: _LanguageCounts,
    smoothing: float,
    text: str,
    occurrences: Column,
) -> Column:
    """Predict each text's language with its per-language ``occurrences`` held out of the counts."""
    languages = language_counts.languages
    doc_counts = language_counts.sizes
    totals = language_counts.counts.sum(0)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(language_counts.counts)

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array, occurrences: pa.Array) -> pa.Array:
        occurrences = (
            occurrences.flatten().to_numpy().reshape(len(texts), len(languages))
        )
        held_out = np.where(occurrences < doc_counts, occurrences, 0.0)
        log_likelihoods, familiar_counts = np.zeros((2, *occurrences.shape))
        ngram_counts = np.zeros(len(texts))
        for row, buckets, counts in _iter_document_counts(hasher, texts):
            ngram_counts[row] = counts.sum()
            train_counts = broadcast_counts.value.take(buckets, axis=0) - np.outer(
                counts, held_out[row]
            )
            probs = train_counts / np.maximum(
                totals - ngram_counts[row] * held_out[row], 1
            )
            log_likelihoods[row] = counts @ np.log(probs + smoothing)
            familiar_counts[row] = counts @ (probs > smoothing)
        log_priors = np.log(doc_counts - held_out)
        return _select_top_language(
            hasher,
            languages,
            texts,
            log_priors,
            log_likelihoods,
            familiar_counts,
            ngram_counts,
        )

    return predict(text, occurrences)


def _select_top_language(
    hasher: NgramHasher,
    languages: tuple[str, ...],
    texts: pa.Array,
    log_priors: np.ndarray,
    log_likelihoods: np.ndarray,
    familiar_counts: np.ndarray,
    ngram_counts: np.ndarray,
) -> pa.Array:
    # Each character appears in n-grams of every length, so scale down to avoid overcounting.
    log_joint = log_likelihoods / hasher.longest + log_priors
    top_indices = log_joint.argmax(1)
    score = 1 / np.exp(log_joint - log_joint.max(1, keepdims=True)).sum(1)
    familiarity = familiar_counts[np.arange(len(texts)), top_indices] / np.maximum(
        ngram_counts, 1
    )
    has_letter = np.array(
        [any(map(str.isalpha, text)) for text in as_strings(texts)], bool
    )
    labels = np.where(
        has_letter, np.array(languages, object)[top_indices], UNDETERMINED
    )
    fields = [
        pa.array(labels, pa.string()),
        score * has_letter,
        familiarity * has_letter,
    ]
    return pa.StructArray.from_arrays(fields, _PREDICTION_TYPE.names)


def _iter_document_counts(
    hasher: NgramHasher, texts: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the row, distinct buckets and counts of each text with n-grams, merged across chunks."""

    def iter_partial_counts() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for rows, buckets, counts in hasher.count(as_strings(texts)):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            for row, start, end in zip(rows[starts], starts, [*starts[1:], len(rows)]):
                yield row, buckets[start:end], counts[start:end].astype(float)

    for row, group in groupby(iter_partial_counts(), lambda entry: entry[0]):
        buckets, counts = map(
            np.concatenate, zip(*(entry[1:] for entry in group), strict=True)
        )
        if (buckets[1:] <= buckets[:-1]).any():
            buckets, inverse_indices = np.unique(buckets, return_inverse=True)
            counts = np.bincount(inverse_indices, counts)
        yield row, buckets, counts


def _multiply_sparse_counts(
    hasher: NgramHasher, texts: pa.Array, *matrices: np.ndarray
) -> list[np.ndarray]:
    """Return the product of the sparse counts with each matrix, then each text's n-gram total."""
    products = [np.zeros((len(texts), matrix.shape[1])) for matrix in matrices]
    totals = np.zeros(len(texts))
    for rows, buckets, counts in hasher.count(as_strings(texts)):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        weights = counts.astype(float)
        for row, start, end in zip(rows[starts], starts, [*starts[1:], len(rows)]):
            totals[row] += weights[start:end].sum()
            for product, matrix in zip(products, matrices, strict=True):
                product[row] += weights[start:end] @ matrix.take(
                    buckets[start:end], axis=0
                )
    return [*products, totals]


def _normalize_letters(codes: np.ndarray) -> np.ndarray:
    """Lowercase the code points of letters and combining marks, and map all others to 0."""
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(unique_codes[-1] + 1, np.uint32)
    for character in map(chr, unique_codes):
        if unicodedata.category(character)[0] in "LM":
            lookup[ord(character)] = ord(character.lower()[0])
    return lookup.take(codes)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
