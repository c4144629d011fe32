"""Idempotent streaming sinks: replaying a batch has the same effect as writing it once."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hoplake.frames import create_local_df
from hoplake.location import Location
from hoplake.operators.joins import join_summary
from hoplake.schema import columns, combine_schemas
from hoplake.sources import swaps
from hoplake.sources.tables import PartitionedTable

Transform = Callable[[DataFrame], DataFrame]


class AppendOnlyTable(PartitionedTable):
    """An append-only table partitioned by a date column and then by batch ID."""

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        split_by: str,
        *,
        gather: bool = False,
    ):
        schema = combine_schemas(schema, columns(batch_id=LongType()))
        super().__init__(folder, schema, split_by, then_by=["batch_id"], gather=gather)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, overwriting any output from a previous attempt of the same batch."""
        self.overwrite_splits(df.withColumn("batch_id", F.lit(batch_id)))

    def unseen(
        self, df: DataFrame, keys: Sequence[str], dates: Collection, batch_id: int
    ) -> DataFrame:
        """Return the rows whose date and key were not written by an earlier batch.

        Without a watermark, streaming ``dropDuplicates`` would keep unbounded state, and it would
        shuffle all duplicates of a row to one task. This scans only the partitions for ``dates``
        (the dates in ``df``) and keeps only the batch's keys. ``df`` must already be deduplicated.
        """
        keys = [self.split_by, *keys]
        existing_keys_df = (
            self.read(dates).filter(F.col("batch_id") < batch_id).select(*keys)
        )
        if existing_keys_df.isEmpty():
            return df
        duplicate_keys_df = join_summary(
            existing_keys_df, df.select(*keys), keys, "left_semi"
        )
        return join_summary(df, duplicate_keys_df, keys, "left_anti")


class _Segment(NamedTuple):
    """A directory holding batches ``first`` through ``last``, inclusive."""

    first: int
    last: int

    def __str__(self) -> str:
        return f"batches_{self.first}_{self.last}"


class MergeOnReadTable:
    """A table that writes each batch as a separate segment and merges the segments on read.

    ``merge_fn`` aggregates rows by key (e.g. sum or max) and must be associative and commutative.
    ``finalize_fn`` converts the merged rows to the table's output. Compaction runs once ``fan_in``
    similarly sized segments accumulate, so write amplification is logarithmic and a large segment
    is never rewritten just to absorb small ones.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        merge_fn: Transform,
        finalize_fn: Transform = lambda df: df,
        fan_in: int = 16,
    ):
        self.folder, self.schema = folder, schema
        self._fold = merge_fn
        self._finish = finalize_fn
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        """Return the merged table as of the last committed batch."""
        return self._finish(self._fold(self.read_unfolded()))

    def read_unfolded(self) -> DataFrame:
        """Return the unmerged rows, where a key appears once per segment that contains it."""
        return self._load(self._segments())

    def holds(self, batch_id: int) -> bool:
        return any(segment.last >= batch_id for segment in self._stored())

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch atomically, unless a previous attempt already committed it."""
        if not self.holds(batch_id):
            self._compact()
            self._write(df, _Segment(batch_id, batch_id))

    def _compact(self) -> None:
        segments = self._segments()
        if len(segments) >= self._fan_in:
            sizes = [(self.folder / str(segment)).size() for segment in segments]
            for start in range(len(segments) - self._fan_in + 1):
                if 2 * max(sizes[start:]) <= sum(sizes[start:]):
                    merged = _Segment(segments[start].first, segments[-1].last)
                    self._write(self._load(segments[start:]), merged)
                    break
        for segment in set(self._stored()) - set(self._segments()):
            swaps.archive(self.folder / str(segment), self.folder, str(segment))

    def _stored(self) -> list[_Segment]:
        return [
            _Segment(*map(int, entry.name.split("_")[1:]))
            for entry in self.folder.entries()
        ]

    def _segments(self) -> list[_Segment]:
        """Return the active segments in batch order, excluding those superseded by compaction."""
        segments = []
        for segment in sorted(
            self._stored(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not segments or segment.first > segments[-1].last:
                segments.append(segment)
        return segments

    def _load(self, segments: Sequence[_Segment]) -> DataFrame:
        spark = self.folder.spark
        paths = [(self.folder / str(x)).uri for x in segments]
        if not paths:
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        with swaps.adding(self.folder, str(segment)) as staging_dir:
            self._fold(df).to(self.schema).write.parquet(staging_dir.uri)


def make_sum_aggregator(keys: Sequence[str], *count_cols: str) -> Transform:
    """Return a transform that sums ``count_cols`` by key and drops keys whose first sum is 0."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        return totals_df.filter(F.col(count_cols[0]) != 0)

    return sum_by_key
