"""Entity resolution for sites listed under multiple ids, which exact deduplication misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions import geo
from hoplake.functions.cleaning import is_plausible_phone
from hoplake.functions.keys import fingerprint, normalize_text, null_if_empty
from hoplake.operators.components import connected_components
from hoplake.operators.joins import join_summary
from hoplake.operators.listings import deduplicate_by_key
from hoplake.operators.points import points, with_cube_keys, explode_nearby_cubes
from hoplake.operators.reach import find_group_pairs_within_radius
from hoplake.operators.records import filter_records_with_id
from hoplake.operators.similar_texts import find_similar_texts
from hoplake.schema import CITY_KEYS, RECORD_FIELDS
from hoplake.scratch import materialize

_LISTING_COLUMNS = ("id", "text", "latitude", "longitude")
_NAME_GROUP_COLUMNS = ("text", "id", "group")
_ADDRESS_KEYS = (*CITY_KEYS, "address_1")


def near_duplicates(
    silver: DataFrame, radius_km: float = 0.2, max_edits: int = 2, crowd: int = 64
) -> DataFrame:
    """Find id pairs with similar names within ``radius_km``, with their minimum edit distance.

    Listings are indexed in a grid of small cubes. In cubes with at most ``crowd`` listings, each
    probe row is compared with all of them, across several tasks if there are many probes. In denser
    cubes, distinct names are matched first and only ids with matching names are compared.
    ``crowd`` affects performance only.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    listings = materialize(
        points(filter_records_with_id(silver))
        .select("id", normalize_text("name").alias("text"), latitude, longitude)
        .filter((F.col("text") != "") & ((latitude != 0) | (longitude != 0)))
        .distinct()
        .withColumn(
            "position", geo.to_cartesian(latitude, longitude, geo.EARTH_RADIUS_KM)
        )
    )

    cube_size = F.lit(2.5 * radius_km)
    search_radius = F.lit(1.001 * radius_km)
    indexed = with_cube_keys(
        listings.withColumn("cube", geo.to_grid_cube(F.col("position"), cube_size))
    )
    probes = with_cube_keys(explode_nearby_cubes(listings, search_radius, cube_size))
    dense_cubes = materialize(
        indexed.groupBy("cube").count().filter(F.col("count") > crowd)
    )

    def filter_by_density(how: str) -> list[DataFrame]:
        return [df.join(dense_cubes, "cube", how) for df in (indexed, probes)]

    matches = _match_directly(*filter_by_density("left_anti"), radius_km, max_edits)
    if not dense_cubes.isEmpty():
        matches = matches.union(
            _match_by_name(*filter_by_density("left_semi"), radius_km, max_edits, crowd)
        )
    return matches.groupBy("left_id", "right_id").agg(
        F.min("edits").alias("name_edits")
    )


def duplicate_clusters(silver: DataFrame) -> DataFrame:
    """Assign each id to a cluster of ids transitively linked by a shared phone or address.

    Ids that share a value are linked to the smallest of them rather than pairwise, so the edge
    count stays linear even when many listings share a value, such as a switchboard number.
    """
    listings = filter_records_with_id(silver).select(
        "id", "phone", *(normalize_text(c).alias(c) for c in _ADDRESS_KEYS)
    )
    phone_key = F.when(is_plausible_phone(F.col("phone")), fingerprint(["phone"]))
    address_key = F.when(
        (F.col("city") != "") & (F.col("address_1") != ""), fingerprint(_ADDRESS_KEYS)
    )
    contact_key = F.explode(F.array(phone_key, address_key)).alias("contact")
    contacts = materialize(listings.select("id", contact_key).dropna().distinct())
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("id").alias("neighbour"), F.max("id").alias("last_id"))
        .filter(F.col("neighbour") != F.col("last_id"))
        .drop("last_id")
    )
    edges = join_summary(contacts, shared_contacts, ["contact"]).filter(
        F.col("id") != F.col("neighbour")
    )
    clusters = connected_components(
        edges.select(F.col("id").alias("node"), "neighbour")
    )

    cluster_stats = clusters.groupBy("component").agg(
        F.min("node").alias("first_id"), F.count("*").alias("id_count")
    )
    clustered_ids = join_summary(
        clusters, cluster_stats, ["component"]
    ).withColumnRenamed("node", "id")
    return (
        listings.select("id")
        .distinct()
        .join(clustered_ids, "id", "left")
        .select(
            "id",
            F.coalesce("first_id", "id").alias("cluster_id"),
            F.coalesce("id_count", F.lit(1)).alias("cluster_size"),
        )
    )


def distinct_sites(silver: DataFrame) -> DataFrame:
    """Deduplicate listings, keeping the most complete record in each cluster.

    ``listing_count`` is the number of ids in the cluster. Each distinct row without an id is
    treated as a separate site with a null ``cluster_id``.
    """
    values = F.array(*(null_if_empty(F.trim(name)) for name in RECORD_FIELDS))
    completeness_order = [F.size(F.array_compact(values)).desc(), F.col("id")]
    clustered = join_summary(
        filter_records_with_id(silver), duplicate_clusters(silver), ["id"]
    )
    sites = deduplicate_by_key(
        clustered, "cluster_id", prefer=completeness_order
    ).select("cluster_id", F.col("cluster_size").alias("listing_count"), *RECORD_FIELDS)
    rows_without_id = silver.filter(null_if_empty(F.col("id")).isNull())
    return sites.union(
        rows_without_id.select(F.lit(None), F.lit(1), *RECORD_FIELDS).distinct()
    )


def _prefix_listing_columns(listings: DataFrame, prefix: str) -> DataFrame:
    return listings.select(
        "cube", *(F.col(c).alias(f"{prefix}_{c}") for c in _LISTING_COLUMNS)
    )


def _match_directly(
    indexed: DataFrame, probes: DataFrame, radius_km: float, max_edits: int
) -> DataFrame:
    coordinate_cols = [
        "left_latitude",
        "left_longitude",
        "right_latitude",
        "right_longitude",
    ]
    within_radius = geo.great_circle_km(*map(F.col, coordinate_cols)) <= radius_km
    edit_distance = F.levenshtein("left_text", "right_text", max_edits)
    pairs = join_summary(
        _prefix_listing_columns(probes, "right"),
        _prefix_listing_columns(indexed, "left"),
        ["cube"],
    )
    matches = pairs.filter(
        (F.col("left_id") < F.col("right_id")) & within_radius & (edit_distance >= 0)
    )
    return matches.select("left_id", "right_id", edit_distance.alias("edits"))


def _match_by_name(
    indexed: DataFrame, probes: DataFrame, radius_km: float, max_edits: int, crowd: int
) -> DataFrame:
    """Find candidate id pairs by name, then keep those with any positions within the radius."""
    candidates = find_similar_texts(indexed, probes, "cube", max_edits, crowd)
    group_points = []
    for listings, side in ((indexed, "left"), (probes, "right")):
        grouped = listings.withColumn("side", F.lit(side))
        grouped = grouped.withColumn(
            "group", fingerprint(["side", "cube", "text", "id"])
        )
        group_points.append(grouped.select("group", "latitude", "longitude"))
        name_groups = grouped.select(
            "cube", *(F.col(c).alias(f"{side}_{c}") for c in _NAME_GROUP_COLUMNS)
        )
        candidates = join_summary(
            candidates, name_groups.distinct(), ["cube", f"{side}_text"]
        )
    pairs = candidates.filter(F.col("left_id") < F.col("right_id"))
    output_cols = ["left_id", "right_id", "edits"]
    return find_group_pairs_within_radius(
        pairs, group_points[0].union(group_points[1]), radius_km, output_cols
    )
