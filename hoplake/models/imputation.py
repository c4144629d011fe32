"""Imputes the type or country of records excluded from silver because that field is missing.

The model is a decision list. Each feature value, such as the last word of a name or a grid cell,
becomes a rule that predicts its most frequent label, and a record takes the label of its
highest-confidence rule. Training is two aggregations and prediction is a join, so label and feature
cardinality is not limited by one machine's memory, and every prediction is interpretable.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.frames import with_expensive_columns
from hoplake.functions.keys import (
    normalize_text,
    most_frequent,
    null_if_empty,
    split_words,
)
from hoplake.operators.joins import join_summary
from hoplake.operators.listings import get_latest_listings
from hoplake.operators.points import with_coordinates
from hoplake.scratch import materialize

# Ids end in a hexadecimal digit, so these hold out a quarter of the listings.
_TEST_ID_ENDINGS = ("0", "1", "2", "3")

# Rules are ranked by the lower bound of the 95% Wilson score interval for their accuracy.
_Z_SCORE = 1.96

_FEATURE_KEYS = ["clue", "value"]


def suggest_types(snapshots: DataFrame) -> DataFrame:
    """Return a ``predicted_type`` for listings with no type and for held-out test listings."""
    records = with_expensive_columns(
        get_latest_listings(snapshots), words=split_words("name")
    )
    words = F.col("words")
    next_words = F.array_append(F.slice(words, 2, F.size(words)), "<end>")
    features = {
        "name word": words,
        "name phrase": F.zip_with(
            words, next_words, lambda word, next_word: _concat_or_null(word, next_word)
        ),
        "contacts": F.array(
            _concat_or_null(*map(F.isnull, ("address_1", "phone", "website_url")))
        ),
    }
    return _predict_labels(records, "brewery_type", "type", features)


def suggest_countries(snapshots: DataFrame) -> DataFrame:
    """Return a ``predicted_country`` for listings with no country and for held-out listings."""
    state, province, city = (
        null_if_empty(normalize_text(x)) for x in ("state", "state_province", "city")
    )
    postal_code = null_if_empty(
        F.regexp_replace("postal_code", r"^[\s\h]+|[\s\h]+$", "")
    )
    postal_format = F.regexp_replace(
        F.regexp_replace(postal_code, r"\p{L}", "A"), r"\d", "9"
    )

    def grid_cell(degrees: float) -> Column:
        cell_indices = (
            F.floor(F.col(axis) / degrees) for axis in ("latitude", "longitude")
        )
        return F.when(F.col("is_point"), _concat_or_null(F.lit(degrees), *cell_indices))

    features = {
        "state": F.array(state, province),
        "city": F.array(city, _concat_or_null(F.coalesce(state, province), city)),
        "postal code": F.array(
            postal_format, *(_concat_or_null(x, postal_format) for x in (state, city))
        ),
        "map cell": F.array(grid_cell(0.25), grid_cell(1.0), grid_cell(4.0)),
    }
    records = with_coordinates(get_latest_listings(snapshots))
    return _predict_labels(records, "country", "country", features)


def learn_rules(examples: DataFrame) -> DataFrame:
    """Return the most frequent ``label`` and its confidence (``trust``) per ``(clue, value)``."""
    count = F.col("count")
    successes, trials = F.max(count), F.sum(count)
    margin = _Z_SCORE * F.sqrt(successes * (1 - successes / trials) + _Z_SCORE**2 / 4)
    wilson_bound = (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)
    return (
        examples.groupBy(*_FEATURE_KEYS, "label")
        .count()
        .groupBy(*_FEATURE_KEYS)
        .agg(
            most_frequent(F.col("label"), count).alias("suggestion"),
            wilson_bound.alias("trust"),
        )
    )


def _predict_labels(
    records: DataFrame,
    label_col: str,
    output_suffix: str,
    features: Mapping[str, Column],
) -> DataFrame:
    label = F.col(label_col)
    split = (
        F.when(null_if_empty(label).isNull(), "missing")
        .when(F.col("id").substr(-1, 1).isin(*_TEST_ID_ENDINGS), "test")
        .otherwise("train")
    )
    # Every record has this constant feature, so predictions fall back to the most frequent label.
    features = {**features, "any record": F.array(F.lit(""))}
    base_cols = ["id", split.alias("id_role"), label.alias("label")]
    feature_cols = (
        F.array_distinct(values).alias(name) for name, values in features.items()
    )
    feature_rows = (
        materialize(records.select(*base_cols, *feature_cols))
        .unpivot(["id", "id_role", "label"], list(features), "clue", "values")
        .select("id", "id_role", "label", "clue", F.explode("values").alias("value"))
        .filter(F.isnotnull("value"))
    )
    is_training = F.col("id_role") == "train"
    rules = learn_rules(feature_rows.filter(is_training))
    prediction = most_frequent(F.col("suggestion"), F.col("trust"))
    return (
        join_summary(feature_rows.filter(~is_training), rules, _FEATURE_KEYS, "left")
        .groupBy("id", "id_role", F.col("label").alias(f"known_{output_suffix}"))
        .agg(prediction.alias(f"predicted_{output_suffix}"))
    )


def _concat_or_null(*parts: Column) -> Column:
    """Concatenate the columns with a ``|`` separator, returning null if any is null."""
    separated = [item for part in parts for item in (part.cast("string"), F.lit("|"))]
    return F.concat(*separated[:-1])
