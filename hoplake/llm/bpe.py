"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Most words in a corpus are duplicates, so each task packs its documents into dictionary-encoded
blocks: one row with the block's distinct words, and each document as a list of word indices. Spark
applies the ranked merges once per distinct word, then reassembles the documents. Words are
deduplicated per block, not globally, because joining the tokens back would shuffle every word twice.
"""

import base64
import heapq
import json
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType

from hoplake.frames import quoted_col
from hoplake.llm.batches import as_strings
from hoplake.llm.columns import let
from hoplake.schema import columns

# Pre-tokenization pattern that GPT-2-style vocabularies use to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The fold is quadratic in a word's byte length, so the rare longer word is merged using a heap.
_POSITION_BITS = 8
_MAX_FOLD_LENGTH = 2**_POSITION_BITS
_RANK_RANGE = range(2 ** (31 - _POSITION_BITS))

_ROWS_PER_BATCH = 32
_TOKEN_IDS_TYPE = ArrayType(IntegerType())


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token to its rank, which is both its token ID and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len({rank for rank in self.ranks.values() if rank in _RANK_RANGE}) < len(
            self.ranks
        ):
            raise ValueError(
                f"each token needs a rank of its own, from 0 to {_RANK_RANGE[-1]}"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    block_words: int = 6_000_000,
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns plus ``token_ids``.

    No special tokens are added, and null text yields no IDs. ``block_words`` trades task memory
    against merging the same word again in another block; it doesn't affect the result.
    """
    keep_cols = [quoted_col(name) for name in keep if name.lower() != "token_ids"]
    input_df = docs.select(
        F.struct(*keep_cols).alias("kept"), F.col(text).alias("text")
    )
    block_schema = columns(
        words=ArrayType(_TOKEN_IDS_TYPE),
        is_merged=ArrayType(BooleanType()),
        documents=ArrayType(
            columns(kept=input_df.schema["kept"].dataType, word_numbers=_TOKEN_IDS_TYPE)
        ),
    )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenize = partial(regex.compile(pattern).findall, concurrent=False)
        block = _DocumentBlock()
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                block.add(chunk["kept"], map(pretokenize, as_strings(chunk["text"])))
                if len(block) >= block_words:
                    yield block.as_row(broadcast_ranks.value)
                    block = _DocumentBlock()
        if block:
            yield block.as_row(broadcast_ranks.value)

    def merge_words(merge_ranks: Column, index_ranges: Column) -> Column:
        def merge_word(word: Column, is_merged: Column) -> Column:
            return F.when(is_merged, word).otherwise(
                _fold_merges(word, merge_ranks, index_ranges)
            )

        return F.zip_with("words", "is_merged", merge_word)

    def assemble_documents(word_token_ids: Column) -> Column:
        def assemble_document(document: Column) -> Column:
            ids = F.flatten(
                F.transform(document["word_numbers"], lambda idx: word_token_ids[idx])
            )
            return F.struct(document["kept"].alias("kept"), ids.alias("token_ids"))

        return F.transform("documents", assemble_document)

    indices = F.sequence(F.lit(1), F.lit(_MAX_FOLD_LENGTH))
    index_ranges = F.transform(indices, lambda _, size: F.slice(indices, 1, size))
    word_token_ids = F.zip_with(
        F.array(_build_rank_map(vocabulary)), F.array(index_ranges), merge_words
    )[0]
    encoded = let(word_token_ids, assemble_documents)
    return (
        input_df.mapInArrow(pack_blocks, block_schema)
        .select(F.inline(encoded))
        .select("kept.*", "token_ids")
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to bytes, skipping null and unknown IDs. A null array returns null."""
    tokens_by_rank = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        tokens_by_rank[rank] = base64.b64encode(token).decode()
    # Only strings can be concatenated in one pass. Casting binary to string and back is lossless.
    lookup = F.from_json(F.lit(json.dumps(tokens_by_rank)), "array<binary>").cast(
        "array<string>"
    )
    return F.array_join(
        F.transform(token_ids, lambda rank: F.get(lookup, rank)), ""
    ).cast("binary")


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Build a literal lookup of token pairs' merge ranks, indexed by ``[left ^ right][right]``.

    Spark map lookups are linear scans, so the entries are bucketed into many small maps. Ranks are
    shifted to leave room for a position in the word, so a single minimum finds both.
    """
    ranks = vocabulary.ranks
    buckets = [([], []) for _ in range(2 ** max(ranks.values()).bit_length())]
    for token, rank in ranks.items():
        for boundary in range(1, len(token)):
            left = ranks.get(token[:boundary])
            right = ranks.get(token[boundary:])
            if left is not None and right is not None:
                keys, values = buckets[left ^ right]
                keys.append(right)
                values.append(rank << _POSITION_BITS)

    def parse_buckets(buckets_json: Column) -> Column:
        pairs = F.from_json(buckets_json, "array<array<array<int>>>")
        return F.transform(pairs, lambda pair: F.map_from_arrays(pair[0], pair[1]))

    # Sending a JSON string to each task is many times faster than sending the parsed objects.
    return let(F.lit(json.dumps(buckets, separators=",:")), parse_buckets)


def _fold_merges(word: Column, merge_ranks: Column, index_ranges: Column) -> Column:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

    Each step has one fewer pair. ``index_ranges[n]`` runs from 1 to n, so a lambda over it receives
    the indices of both tokens in each pair. That is far cheaper than slicing and concatenating.
    """

    def merge_once(ids: Column, pair_count: Column) -> Column:
        def pack_rank_and_position(right: Column, left: Column) -> Column:
            return merge_ranks[ids[left].bitwiseXOR(ids[right])][ids[right]].bitwiseOR(
                left
            )

        def merge_pair(best_merge: Column, position: Column) -> Column:
            def select_token(right: Column, left: Column) -> Column:
                unmerged_id = F.when(left < position, ids[left]).when(
                    left > position, ids[right]
                )
                return unmerged_id.otherwise(F.shiftright(best_merge, _POSITION_BITS))

            return F.transform(index_ranges[pair_count], select_token)

        def apply_merge(best_merge: Column) -> Column:
            position = best_merge.bitwiseAND(_MAX_FOLD_LENGTH - 1)
            return F.when(best_merge.isNull(), ids).otherwise(
                let(position, partial(merge_pair, best_merge))
            )

        return let(
            F.array_min(F.transform(index_ranges[pair_count], pack_rank_and_position)),
            apply_merge,
        )

    return F.aggregate(F.reverse(index_ranges[F.size(word) - 1]), word, merge_once)


def _merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Compute the same result as ``_fold_merges`` in O(n log n) time using a min-heap."""
    if word in ranks:
        return [ranks[word]]
    size, heap = len(word), []
    # Doubly linked list of token boundaries. A removed boundary has ``next_pos`` set to 0.
    prev_pos = array("i", range(-1, size))
    next_pos = array("i", range(1, size + 2))

    def get_merge_rank(pos: int) -> int | None:
        return (
            ranks.get(word[prev_pos[pos] : next_pos[pos]])
            if 0 < pos < size and next_pos[pos]
            else None
        )

    def push_candidate(pos: int) -> None:
        if (rank := get_merge_rank(pos)) is not None:
            heapq.heappush(heap, rank * size + pos)

    for pos in range(size):
        push_candidate(pos)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), size)
        if rank == get_merge_rank(pos):
            start, end = prev_pos[pos], next_pos[pos]
            next_pos[start], prev_pos[end], next_pos[pos] = end, start, 0
            push_candidate(start)
            push_candidate(end)
    return [
        ranks[word[start : next_pos[start]]] for start in range(size) if next_pos[start]
    ]


class _DocumentBlock:
    """Buffers documents as lists of word indices until they are emitted as a single row."""

    def __init__(self) -> None:
        self._number_of = defaultdict(count().__next__)
        self._numbers = array("i")
        self._ends = [0]
        self._kept = []

    def __len__(self) -> int:
        return len(self._numbers) + len(self._ends) - 1

    def add(self, keep_values: pa.Array, words_per_doc: Iterable[list[str]]) -> None:
        # Copy the array, since the original would keep its batch's texts in memory.
        self._kept.append(pa.concat_arrays([keep_values]))
        for words in words_per_doc:
            self._numbers.fromlist([*map(self._number_of.__getitem__, words)])
            self._ends.append(len(self._numbers))

    def as_row(self, ranks: Mapping[bytes, int]) -> pa.RecordBatch:
        """Build a one-row batch. Words hold byte IDs, or final IDs if one token or too long to fold."""
        byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        ids = array("i")
        offsets = array("i", [0])
        is_merged = []
        for word in map(str.encode, self._number_of):
            is_merged.append(word in ranks or len(word) > _MAX_FOLD_LENGTH)
            ids.fromlist(
                _merge_by_heap(word, ranks)
                if is_merged[-1]
                else [byte_ids[x] for x in word]
            )
            offsets.append(len(ids))
        self._number_of.clear()

        fields = [
            pa.concat_arrays(self._kept),
            _to_list_array(self._ends, self._numbers),
        ]
        column_values = {
            "words": _to_list_array(offsets, ids),
            "is_merged": pa.array(is_merged, pa.bool_()),
            "documents": pa.StructArray.from_arrays(fields, ["kept", "word_numbers"]),
        }
        list_arrays = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in column_values.values()
        ]
        return pa.record_batch(list_arrays, list(column_values))


def _to_list_array(offsets: Sequence[int], values: Sequence[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.asarray(offsets, np.int32), np.asarray(values, np.int32)
    )
