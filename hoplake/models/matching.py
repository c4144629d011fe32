"""Supervised entity matching: predicts whether two listings refer to the same site."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.frames import with_expensive_columns
from hoplake.functions import geo
from hoplake.functions.cleaning import is_plausible_phone
from hoplake.functions.keys import normalize_text, null_if_empty, split_words
from hoplake.operators.joins import join_materialized
from hoplake.operators.points import with_coordinates
from hoplake.scratch import materialize

_TEST_SPLIT_MODULUS = 4
_REGULARISATION = 0.003


def score_pairs(pairs: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the match probability for unlabelled and held-out pairs.

    Every fourth labelled pair is held out as ``test``; the rest train a logistic regression on
    name, contact and location similarity. Pairs with an unknown listing id are dropped.
    """
    label = F.col("same_site")
    split = (
        F.when(label.isNull(), "unreviewed")
        .when(F.col("pair_id") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    similarities = F.array(*_similarity_features(F.col("left"), F.col("right")))
    examples = materialize(
        _with_profiles(pairs, silver).select(
            "pair_id",
            split.alias("pair_role"),
            label,
            similarities.alias("similarities"),
        )
    )
    is_training = F.col("pair_role") == "train"
    scored = examples.filter(~is_training).withColumn(
        "score", _fit(examples.filter(is_training))
    )
    predicted = (F.col("score") >= 0.5).alias("predicted")
    return scored.select("pair_id", "pair_role", label, "score", predicted)


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return an expression mapping ``similarities`` to a match probability."""
    total, matches = train_df.agg(F.count("*"), F.count_if("same_site")).first()
    if matches in (0, total):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit((matches + 1) / (total + 2))
    labelled = train_df.select(
        array_to_vector(F.col("similarities")).alias("features"),
        F.col("same_site").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(labelled)
    weights = model.coefficients.toArray().tolist()
    terms = (F.col("similarities")[n] * weight for n, weight in enumerate(weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _with_profiles(pairs: DataFrame, silver: DataFrame) -> DataFrame:
    """Add ``left`` and ``right`` structs with the comparison fields of one record per listing."""
    listing_ids = materialize(
        pairs.select(F.explode(F.array("left_id", "right_id"))).distinct()
    )
    records = with_coordinates(silver.join(listing_ids.toDF("id"), "id", "left_semi"))
    domain = F.regexp_extract(F.lower("website_url"), r"//(?:www\.)?([^/]+)", 1)
    profile = F.struct(
        F.array_remove(split_words("name"), "the").alias("words"),
        F.when(is_plausible_phone(F.col("phone")), F.col("phone")).alias("phone"),
        null_if_empty(domain).alias("site"),
        *(
            null_if_empty(normalize_text(x)).alias(x)
            for x in ("address_1", "postal_code", "city")
        ),
        *(
            F.when(F.col("is_point"), F.col(x)).alias(x)
            for x in ("latitude", "longitude")
        ),
    )
    candidates = with_expensive_columns(records, profile=profile)
    profiles = materialize(candidates.groupBy("id").agg(F.max("profile")))
    for side in ("left", "right"):
        pairs = join_materialized(
            pairs, profiles.toDF(f"{side}_id", side), [f"{side}_id"]
        )
    return pairs


def _similarity_features(left: Column, right: Column) -> list[Column]:
    """Build features ranging from -1 (different) to 1 (equal), with 0 if either side is missing."""

    def edit_similarity(a: Column, b: Column) -> Column:
        max_length = F.greatest(F.length(a), F.length(b))
        return 1 - F.try_divide(F.levenshtein(a, b), max_length)

    def exact_match(field: str) -> Column:
        return (left[field] == right[field]).cast("double")

    words = left["words"], right["words"]
    first_word_similarity = edit_similarity(*(F.get(side, 0) for side in words))
    distance_km = geo.great_circle_km(
        left.latitude, left.longitude, right.latitude, right.longitude
    )
    similarities = [
        edit_similarity(*(F.array_join(side, " ") for side in words)),
        first_word_similarity,
        edit_similarity(*(F.get(side, 1) for side in words)),
        F.try_divide(F.size(F.array_intersect(*words)), F.size(F.array_union(*words))),
        first_word_similarity * exact_match("city"),
        *map(exact_match, ("phone", "site", "address_1", "postal_code", "city")),
        *(F.exp(-distance_km / scale_km) for scale_km in (0.2, 50.0)),
    ]
    return [F.coalesce(2 * similarity - 1, F.lit(0.0)) for similarity in similarities]
