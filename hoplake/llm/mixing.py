"""Mix the sources of a corpus to target weights by systematic sampling.

Within a source, the cumulative sum of expected copies plus one random offset assigns each document
an interval, and the document is emitted once per integer boundary that the interval crosses. Its
copy count is therefore the expected count rounded up or down. Documents are sorted by size, which
keeps a source's sampled word count within one document of its target. All sums are computed in
blocks, never in one task per source, and there may be as many sources as documents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.frames import unique_column_name
from hoplake.llm.columns import split_words
from hoplake.operators.joins import join_materialized, join_summary
from hoplake.operators.ranking import with_running_totals
from hoplake.scratch import materialize

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copies are stored as fixed-point integers. Their sums are exact, so no boundary is
# double-counted or missed regardless of partitioning.
_FIXED_POINT_BITS = 40
_FIXED_POINT_SCALE = 2**_FIXED_POINT_BITS
_WIDE_INTEGER_TYPE = "decimal(38, 0)"
_REPORT_COLUMNS = ("size", "source_size", "target")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name. Weights need not sum to 1."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that repeats ``cycle`` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources, [], [F.asc_nulls_last("source")], {"place": F.lit(1)}
        )
        weights = F.lit([float(weight) for weight in cycle])
        return ranked.withColumn(
            "weight", weights[(F.col("place") - 1) % len(cycle)]
        ).drop("place")

    return add_weights


def compute_source_targets(
    sources: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Allocate a word budget in proportion to ``weight`` and add each source's ``target``.

    Targets are capped at ``max_copies`` times ``source_size``, and the excess is redistributed to
    uncapped sources (water-filling). Sources saturate in order of their cap-to-weight ratio.
    Treating any prefix of that order as saturated never overestimates the words per unit of weight
    left for the rest, and the correct prefix gives the exact value, so the maximum is the solution.
    """
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        [],
        [cap / weight, "source"],
        {"limit_so_far": cap, "weight_so_far": weight},
        {"all_weight": weight},
    )
    remaining_words = budget - F.col("limit_so_far") + cap
    remaining_weight = (
        F.greatest(F.col("all_weight") - F.col("weight_so_far"), F.lit(0)) + weight
    )
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", F.least(cap, F.greatest(weight, F.lit(0)) * words_per_weight)
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: float = 3,
    seed: int = 0,
    doc_id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` to each row.

    The total budget is ``share`` times the corpus word count. Null is treated as its own source.
    Sources with no words or no weight get no copies. Each duplicate row gets its own sampling
    interval. The result depends only on the rows and ``seed``, not on row order or file layout.
    """
    key_col, plan_col, index_col = (
        unique_column_name(name, docs) for name in ("identity", "plan", "place")
    )
    doc_key = F.struct(
        F.col(source_col).alias("source"),
        F.col(doc_id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    doc_sizes = docs.select(
        doc_key.alias("identity"), F.size(split_words(F.col(text_col))).alias("size")
    )
    unique_docs = materialize(
        doc_sizes.groupBy("identity").agg(
            F.col("identity.source"),
            F.max("size").cast("long").alias("size"),
            F.count("*").alias("row_count"),
        )
    )
    word_count = F.sum(F.col("size") * F.col("row_count")).alias("source_size")
    source_sizes = materialize(unique_docs.groupBy("source").agg(word_count))
    total_words, has_duplicates = unique_docs.agg(
        word_count, F.max("row_count") > 1
    ).first()
    targets = compute_source_targets(
        materialize(weighting(source_sizes)), share * (total_words or 0), max_copies
    )
    intervals = _with_cumulative_offsets(
        join_summary(unique_docs, targets, ["source"]), seed
    )
    plan_struct = F.struct(*_REPORT_COLUMNS, "row_count", "start", "expected").alias(
        plan_col
    )
    plans = materialize(intervals.select(F.col("identity").alias(key_col), plan_struct))

    keyed_docs = docs.withColumn(key_col, doc_key)
    doc_plan = F.col(plan_col)
    planned_docs = join_materialized(keyed_docs, plans, [key_col]).withColumn(
        index_col, F.lit(0)
    )
    if has_duplicates:
        is_duplicate = doc_plan["row_count"] > 1
        duplicates = join_materialized(
            keyed_docs, materialize(plans.filter(is_duplicate)), [key_col]
        )
        planned_docs = planned_docs.filter(~is_duplicate).union(
            _with_row_index(duplicates, key_col, index_col)
        )
    start = _fractional_part(
        doc_plan["start"]
        + doc_plan["expected"] * F.col(index_col).cast(_WIDE_INTEGER_TYPE)
    )
    copies = F.shiftright(start + doc_plan["expected"], _FIXED_POINT_BITS).cast("int")
    output_columns = {name: doc_plan[name] for name in _REPORT_COLUMNS} | {
        "copies": copies
    }
    return planned_docs.withColumns(output_columns).drop(key_col, plan_col, index_col)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a plan ``copies`` times, numbered from 1 in ``copy_no``."""
    copy_numbers = F.sequence(F.lit(1), F.col("copies"))
    return plan.filter(F.col("copies") > 0).withColumn(
        "copy_no", F.explode(copy_numbers)
    )


def _with_cumulative_offsets(unique_docs: DataFrame, seed: int) -> DataFrame:
    """Add fixed-point ``expected`` copies per occurrence and the first occurrence's ``start``."""
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    with_expected = unique_docs.withColumn(
        "expected", F.rint(sampling_rate * _FIXED_POINT_SCALE).cast("long")
    )
    length = F.col("expected") * F.col("row_count").cast(_WIDE_INTEGER_TYPE)
    sort_keys = ["size", F.xxhash64(F.lit(seed), "identity"), "identity"]
    running_totals = with_running_totals(
        with_expected, ["source"], sort_keys, {"end": length}
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_FIXED_POINT_SCALE))
    return running_totals.withColumn(
        "start", _fractional_part(F.col("end") - length + offset)
    )


def _with_row_index(df: DataFrame, key_col: str, index_col: str) -> DataFrame:
    """Add a 0-based index per key in content hash order, computed in blocks even for equal rows."""
    packed = df.select(F.struct("*").alias("row"), F.col(key_col).alias("key"))
    content_hash = F.xxhash64(F.col("row").cast("string"))
    sort_keys = {"content": content_hash, "serial": F.monotonically_increasing_id()}
    materialized = materialize(packed.withColumns(sort_keys))
    numbered = with_running_totals(
        materialized, ["key"], list(sort_keys), {"so_far": F.lit(1)}
    )
    return numbered.select("row.*", (F.col("so_far") - 1).alias(index_col))


def _fractional_part(fixed_point: Column) -> Column:
    return (fixed_point % _FIXED_POINT_SCALE).cast("long")
