"""Resolves the listings change feed to the latest change per listing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.records import (
    clean_records,
    filter_complete_records,
    filter_records_with_id,
)
from hoplake.schema import LISTING_FIELDS

_OUTCOME_COLUMNS = ("is_delete", *LISTING_FIELDS)


def winning_changes(
    changes: DataFrame,
    carried: Sequence[str] = _OUTCOME_COLUMNS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the latest change per listing, ordered by ``changed_at`` and then ``change_id``.

    Out-of-order and duplicate delivery do not affect the result; changes without an id are ignored.
    Using an aggregation reduces hot keys before the shuffle and also supports streaming input.
    """
    latest_change = F.max(F.struct("changed_at", "change_id", *carried)).alias("last")
    return (
        filter_records_with_id(changes)
        .groupBy("id", *within)
        .agg(latest_change)
        .select("id", *within, "last.*")
    )


def get_valid_upserts(latest_changes: DataFrame) -> DataFrame:
    """Return cleaned records to upsert into silver, excluding deletes and incomplete records."""
    return clean_records(
        filter_complete_records(latest_changes.filter(~F.col("is_delete")))
    )
