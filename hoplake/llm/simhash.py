"""Near-duplicate detection using 64-bit SimHash fingerprints joined on covering-code anchors.

Fingerprints are deduplicated before comparison, so exact duplicates of a text add no comparison
cost. Only ids and fingerprints are shuffled until the step that drops duplicate documents.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from hoplake.frames import unique_column_name
from hoplake.llm.batches import as_bytes, chunk_at_whitespace
from hoplake.llm.covering import Anchors
from hoplake.operators.components import connected_components
from hoplake.operators.joins import join_materialized, join_summary
from hoplake.schema import columns
from hoplake.scratch import materialize

_SEED = 42
_REPLICA_SCHEMA = columns(
    anchor=LongType(), neighbour=LongType(), is_away=BooleanType()
)
_CHUNK_BYTES = 2**20
_FINGERPRINTS_PER_BATCH = 2048


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a full text, setting each bit if over half its shingle hashes have it.

    Text is ASCII-lowercased and split on ASCII whitespace. Every shingle occurrence is hashed with
    XXH64. A text with fewer than ``shingle_words`` words forms a single shingle, and a text with no
    words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), 64), bool)
        for row, content in enumerate(as_bytes(texts)):
            bit_counts = np.zeros(64, np.int64)
            shingle_count = 0
            for hashes in _iter_shingle_hashes(content, shingle_words):
                bit_counts += (
                    np.unpackbits(hashes.view(np.uint8))
                    .reshape(-1, 64)
                    .sum(0, np.int32)
                )
                shingle_count += len(hashes)
            bits[row] = 2 * bit_counts > shingle_count
        return pa.array(np.packbits(bits).view(np.int64))

    return compute_fingerprints(text)


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = 1024
) -> DataFrame:
    """Find unique ``(node, neighbour)`` pairs of distinct fingerprints within ``max_distance`` bits.

    A pair could be joined on either fingerprint's primary anchor. Using only the lower one halves
    replication, to about 83 replicas per fingerprint at Hamming distance 2. To handle skew, an
    anchor that is primary for more than ``shard_size`` fingerprints is salted into shards of about
    that size, which doesn't affect the result.
    """
    anchors = Anchors(max_distance)

    def assign_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in (batch["fingerprint"].to_numpy() for batch in batches):
            yield pa.record_batch({"anchor": anchors.homes(values), "node": values})

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
                values = (
                    batch["fingerprint"]
                    .slice(start, _FINGERPRINTS_PER_BATCH)
                    .to_numpy()
                )
                indices, nearby_anchors = anchors.around(values)
                primary_anchors = anchors.homes(values)[indices]
                arrays = [
                    nearby_anchors,
                    values[indices],
                    nearby_anchors != primary_anchors,
                ]
                yield pa.record_batch(arrays, _REPLICA_SCHEMA.names).filter(
                    nearby_anchors <= primary_anchors
                )

    values = fingerprints.select("fingerprint")
    primaries = values.mapInArrow(assign_anchors, "anchor long, node long")
    replicas = values.mapInArrow(replicate, _REPLICA_SCHEMA)
    shard_count = F.ceil(F.count("*") / shard_size).alias("shard_count")
    skewed_anchors = materialize(
        primaries.groupBy("anchor").agg(shard_count).filter("shard_count > 1")
    )
    node = F.col("node")
    neighbour = F.col("neighbour")
    join_keys = ["anchor"]
    if not skewed_anchors.isEmpty():
        shards = F.coalesce("shard_count", F.lit(1))
        join_keys = ["anchor", "shard"]
        primaries = join_materialized(primaries, skewed_anchors, ["anchor"], "left")
        primaries = primaries.withColumn("shard", F.pmod(F.xxhash64(node), shards))
        replicas = join_materialized(replicas, skewed_anchors, ["anchor"], "left")
        replicas = replicas.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), shards - 1))
        )
    return (
        primaries.join(replicas.hint("merge"), join_keys)
        .filter(F.bit_count(node.bitwiseXOR(neighbour)) <= max_distance)
        .filter(F.col("is_away") | (node < neighbour))
        .select(node, neighbour)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge. Each connected component is
    identified by its smallest document id, which is null only if all its ids are. Texts with no
    words are matched like any others. ``is_first`` flags a component's representative rows: those
    with the smallest id, with ties broken by the smallest ``text_hash``.
    """
    fingerprinted = materialize(
        docs.select(
            _row_key(id_col, text_col).alias("identity"),
            simhash(F.col(text_col), shingle_words).alias("fingerprint"),
        )
    )
    deduplicated = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    edges = materialize(find_similar_fingerprints(deduplicated, max_distance))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = materialize(
        deduplicated.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    min_keys = labelled.groupBy("component").agg(F.min("first").alias("first"))
    representatives = join_summary(
        labelled.drop("first"), min_keys, ["component"]
    ).drop("component")
    return join_materialized(
        fingerprinted, materialize(representatives), ["fingerprint"]
    ).select(
        "identity.doc_id",
        "identity.text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("identity") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, even if it has duplicates."""
    join_key = unique_column_name("identity", docs)
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    # Use a string join key: a struct key would be cast for the join, shuffling the texts again.
    retained_keys = groups.filter("is_first").select(
        F.concat_ws(":", "text_hash", "doc_id").alias(join_key)
    )
    keyed = docs.withColumn(join_key, F.concat_ws(":", F.xxhash64(text_col), id_col))
    return (
        keyed.dropDuplicates([join_key])
        .join(retained_keys.distinct(), join_key, "left_semi")
        .drop(join_key)
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts by id, nulls last."""
    return F.struct(
        F.col(id_col).isNull().alias("lacks_id"),
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def _iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    carryover, is_short = [], True
    for chunk in chunk_at_whitespace(text, _CHUNK_BYTES):
        words = carryover + chunk.lower().split()
        shingle_count = max(len(words) - shingle_words + 1, 0)
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
        yield np.fromiter(hashes, np.uint64, shingle_count)
        carryover = words[shingle_count:]
        is_short = is_short and not shingle_count
    if is_short and carryover:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carryover), _SEED)], np.uint64)
