"""Health checks on the lake and on its two feeds, for a scheduler to alert on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.cleaning import CLEANERS, is_plausible_phone
from hoplake.functions.keys import null_if_empty
from hoplake.operators.points import with_coordinates
from hoplake.operators.ranking import lower_medians
from hoplake.operators.records import rejection_reason
from hoplake.schema import FETCH_KEYS, PAGE_KEYS
from hoplake.scratch import materialize

# Known brewery types in the source directory.
KNOWN_TYPES = (
    "brewpub",
    "closed",
    "contract",
    "large",
    "micro",
    "nano",
    "planning",
    "proprietor",
    "regional",
    "taproom",
)


def silver_rule_checks(silver: DataFrame) -> DataFrame:
    """Count data quality violations per country and ``rule``, with an ``example_id`` for each.

    The ``severity`` is ``error`` for violations that loads never produce, meaning another process
    wrote the row, and ``warning`` for source data issues that loads pass through unchanged.
    """
    violations = [
        F.when(
            is_violated,
            F.struct(F.lit(severity).alias("severity"), F.lit(rule).alias("rule")),
        )
        for severity, rules in {
            "error": _build_error_rules(),
            "warning": _build_warning_rules(),
        }.items()
        for rule, is_violated in rules.items()
    ]
    return (
        with_coordinates(silver)
        .select("country", "id", F.inline(F.array(*violations)))
        .filter(F.isnotnull("rule"))
        .groupBy("country", "severity", "rule")
        .agg(
            F.count("*").alias("row_count"),
            F.min(null_if_empty(F.col("id"))).alias("example_id"),
        )
    )


def fetch_pacing(responses: DataFrame) -> DataFrame:
    """Report each fetch's duration and its counts of duplicate responses and missing pages.

    A fetch with gaps in its page sequence (``missing_pages``) is still published, but may be
    incomplete.
    """
    pages = responses.groupBy(*PAGE_KEYS).agg(
        F.count("*").alias("copies"), F.min("fetched_at").alias("fetched_at")
    )
    is_valid_page = F.col("page") >= 1
    return pages.groupBy(*FETCH_KEYS).agg(
        F.count("*").alias("page_count"),
        (F.greatest(F.max("page"), F.lit(0)) - F.count_if(is_valid_page)).alias(
            "missing_pages"
        ),
        F.sum(F.col("copies") - 1).alias("repeated_responses"),
        F.min("fetched_at").alias("started_at"),
        _seconds_between(F.min("fetched_at"), F.max("fetched_at")).alias(
            "duration_seconds"
        ),
    )


def change_feed_lag(changes: DataFrame) -> DataFrame:
    """Report delivery latency per change date, to show how long to wait for late-arriving data."""
    delay = _seconds_between(F.col("changed_at"), F.col("received_at")).alias("delay")
    change_date = F.col("changed_at").cast("date").alias("change_date")
    delivery_counts = materialize(
        changes.groupBy("change_id", change_date, delay).count()
    )
    daily_stats = delivery_counts.groupBy("change_date").agg(
        F.count("*").alias("change_count"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
        F.max("delay").alias("max_delay_seconds"),
    )
    medians = lower_medians(delivery_counts, ["change_date"], "delay")
    return daily_stats.join(
        medians.select("change_date", F.col("median").alias("median_delay_seconds")),
        "change_date",
    )


def _build_error_rules() -> dict[str, Column]:
    cleaning_checks = {
        f"uncleaned_{name}": ~F.col(name).eqNullSafe(cleaner(F.col(name)))
        for name, cleaner in CLEANERS.items()
    }
    return {"incomplete": rejection_reason().isNotNull(), **cleaning_checks}


def _build_warning_rules() -> dict[str, Column]:
    phone = F.col("phone")
    return {
        "no_id": null_if_empty(F.col("id")).isNull(),
        "blank_name": F.trim("name") == "",
        "unknown_type": ~F.col("brewery_type").isin(*KNOWN_TYPES),
        "no_city": null_if_empty(F.trim("city")).isNull(),
        "states_disagree": F.col("state") != F.col("state_province"),
        "streets_disagree": F.col("street") != F.col("address_1"),
        "implausible_phone": (phone != "") & ~is_plausible_phone(phone),
        "not_on_the_map": ~F.col("is_point"),
    }


def _seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in whole seconds, truncated towards zero."""
    return (end - start).cast("interval second").cast("long")
