"""Reports on the distribution of breweries in silver by location and type.

Unless stated otherwise, all rows are counted, strings match exactly and nulls form their own group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.cleaning import has_web_scheme
from hoplake.functions.keys import normalize_text, most_frequent, null_if_empty
from hoplake.operators.counts import count_by, gold_counts, compute_subtotals
from hoplake.operators.joins import join_null_safe, join_summary
from hoplake.operators.points import with_coordinates
from hoplake.operators.ranking import top_per_group
from hoplake.operators.records import filter_records_with_id
from hoplake.schema import CITY_KEYS, GOLD_KEYS, STATE_KEYS
from hoplake.scratch import materialize

# Brewery types that get their own column in the pivot table.
MATRIX_TYPES = ("micro", "brewpub", "large", "closed", "contract", "proprietor")

_LEVELS = {"world": (), "country": ("country",), "state": STATE_KEYS, "city": CITY_KEYS}
_DASHBOARD_VIEWS = {
    "total": (),
    "type": ("brewery_type",),
    "country": ("country",),
    "country_type": ("country", "brewery_type"),
    "state": STATE_KEYS,
    "state_type": (*STATE_KEYS, "brewery_type"),
}


def by_state(silver: DataFrame) -> DataFrame:
    """Count breweries per state, keeping same-named states in different countries separate."""
    return count_by(silver, *STATE_KEYS)


def by_type(silver: DataFrame) -> DataFrame:
    """Count breweries per type."""
    return count_by(silver, "brewery_type")


def by_state_and_type(silver: DataFrame) -> DataFrame:
    """Count breweries per state and type."""
    return count_by(silver, *STATE_KEYS, "brewery_type")


def dashboard_counts(silver: DataFrame) -> DataFrame:
    """Count breweries and map points for every region and type filter on the dashboard."""
    base_counts = (
        with_coordinates(silver)
        .groupBy(*_DASHBOARD_VIEWS["state_type"])
        .agg(
            F.count("*").alias("brewery_count"),
            F.count_if("is_point").alias("point_count"),
        )
    )
    return compute_subtotals(
        base_counts, _DASHBOARD_VIEWS, ["brewery_count", "point_count"], "view_name"
    )


def type_matrix(silver: DataFrame) -> DataFrame:
    """Pivot state counts by type and add each state's most frequent type for a choropleth map."""
    brewery_type = F.col("brewery_type")
    count = F.col("brewery_count")

    def sum_if(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        by_state_and_type(silver)
        .groupBy(*STATE_KEYS)
        .agg(
            *(
                sum_if(brewery_type == name).alias(f"{name}_count")
                for name in MATRIX_TYPES
            ),
            sum_if(~brewery_type.isin(*MATRIX_TYPES)).alias("other_count"),
            F.sum(count).alias("brewery_count"),
            most_frequent(brewery_type, count).alias("leading_type"),
        )
    )


def location_rollup(silver: DataFrame) -> DataFrame:
    """Roll up counts by city, state, country and world, with each row's share of its parent."""
    city_counts = count_by(silver, *CITY_KEYS)
    totals = materialize(
        compute_subtotals(city_counts, _LEVELS, ["brewery_count"], "level_name")
    )
    depth = F.array_position(F.lit(list(_LEVELS)), F.col("level_name")) - 1

    def build_node_key(level: Column) -> Column:
        path = (
            F.when(level > i, F.col(key)).alias(key) for i, key in enumerate(CITY_KEYS)
        )
        return F.struct(level.alias("depth"), *path)

    parents = totals.filter(F.col("level_name") != "city").select(
        build_node_key(depth).alias("parent"),
        F.col("brewery_count").alias("parent_count"),
    )
    share = F.col("brewery_count") / F.col("parent_count")
    children = totals.withColumn("parent", build_node_key(depth - 1))
    with_parents = join_summary(children, parents, ["parent"], "left")
    return with_parents.select(*totals.columns, share.alias("parent_share"))


def top_cities(silver: DataFrame, per_state: int = 3) -> DataFrame:
    """Return each state's top cities by brewery count, with their share of the state total."""
    city_counts = count_by(silver, *CITY_KEYS)
    state_counts = city_counts.groupBy(*STATE_KEYS).agg(
        F.sum("brewery_count").alias("state_count")
    )
    # Rank null cities last instead of filtering them first, so both branches share one scan.
    order_by = [F.isnull("city"), F.desc("brewery_count"), F.col("city")]
    top_ranked = top_per_group(city_counts, STATE_KEYS, order_by, per_state).filter(
        F.isnotnull("city")
    )
    share = (F.col("brewery_count") / F.col("state_count")).alias("state_share")
    return join_null_safe(top_ranked, state_counts, STATE_KEYS).select(
        *STATE_KEYS, "rank_no", "city", "brewery_count", share
    )


def city_concentration(silver: DataFrame) -> DataFrame:
    """Measure how concentrated each country's breweries are across its cities.

    ``concentration`` is the Herfindahl-Hirschman index (the sum of squared city shares), and
    ``cities_for_half`` is the minimum number of cities that account for half of the breweries.
    """
    # Cities of equal size are interchangeable, and n rows yield at most sqrt(2n) distinct sizes.
    histogram = (
        count_by(silver.filter(F.isnotnull("city")), *CITY_KEYS)
        .groupBy("country", F.col("brewery_count").alias("size"))
        .agg(F.count("*").alias("cities"))
    )
    size = F.col("size")
    city_count = F.col("cities")
    total = F.col("total")
    country_window = Window.partitionBy("country")
    larger_cities_window = country_window.orderBy(F.desc(size)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = histogram.withColumns(
        {
            "total": F.sum(size * city_count).over(country_window),
            "in_larger": F.coalesce(
                F.sum(size * city_count).over(larger_cities_window), F.lit(0)
            ),
        }
    )
    cities_needed = F.greatest(
        F.ceil((total / 2 - F.col("in_larger")) / size), F.lit(0)
    )
    return histogram.groupBy("country").agg(
        F.max(total).alias("brewery_count"),
        F.sum(city_count).alias("city_count"),
        F.max(size / total).alias("top_city_share"),
        F.sum(city_count * F.pow(size / total, 2)).alias("concentration"),
        F.sum(F.least(city_count, cities_needed)).alias("cities_for_half"),
    )


def merged_spellings(silver: DataFrame) -> DataFrame:
    """Return the gold counts, merging keys that differ only in case or surrounding spaces."""
    normalized_keys = [
        null_if_empty(normalize_text(key)).alias(key) for key in GOLD_KEYS
    ]
    return (
        gold_counts(silver)
        .select(*normalized_keys, "brewery_count")
        .groupBy(*GOLD_KEYS)
        .agg(
            F.sum("brewery_count").alias("brewery_count"),
            F.count("*").alias("spelling_count"),
        )
    )


def multi_site_names(silver: DataFrame) -> DataFrame:
    """Find brewery names (case-insensitive) that appear in at least two cities, such as chains."""
    sites = filter_records_with_id(silver).select(
        "id",
        normalize_text("name").alias("name_key"),
        *(normalize_text(key).alias(key) for key in CITY_KEYS),
    )
    return (
        sites.filter((F.col("name_key") != "") & (F.col("city") != ""))
        .groupBy("name_key")
        .agg(
            F.count_distinct("id").alias("listing_count"),
            F.count_distinct(F.struct(*CITY_KEYS)).alias("city_count"),
            F.count_distinct("country").alias("country_count"),
        )
        .filter(F.col("city_count") > 1)
    )


def contact_coverage(silver: DataFrame) -> DataFrame:
    """Count the listings per state that have a phone, website, postal address or coordinates."""
    url = F.col("website_url")
    has_phone = F.col("phone").rlike("[0-9]")
    has_website = has_web_scheme(url) & ~url.isin("http://", "https://")
    has_address = (F.trim("address_1") != "") & (F.trim("postal_code") != "")
    has_coordinates = F.col("is_point")
    return (
        with_coordinates(silver)
        .groupBy(*STATE_KEYS)
        .agg(
            F.count("*").alias("brewery_count"),
            F.count_if(has_phone).alias("with_phone"),
            F.count_if(has_website).alias("with_website"),
            F.count_if(has_address).alias("with_address"),
            F.count_if(has_coordinates).alias("with_point"),
            F.count_if(has_phone & has_website & has_address & has_coordinates).alias(
                "with_all"
            ),
        )
    )
