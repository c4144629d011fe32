"""Check that approximate aggregations, samples and ML models stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoplake.models import clusters, imputation, matching
from hoplake.models import queries as models
from hoplake.operators.listings import get_latest_listings
from hoplake.plans.sketches import id_sketches_table, write_id_sketches
from hoplake.reports import estimates, maps
from hoplake.reports import queries as reports
from hoplake.schema import DATED_RECORD_SCHEMA, LABELLED_PAIR_SCHEMA, RECORD_SCHEMA
from hoplake.sources.inputs import MATCH_LABELS, SILVER_STORE, SNAPSHOTS
from hoplake.sql_parts import ACCEPTED_CTE, FIELDS_NULLS_LAST, POINTS_CTE
from tests.comparison import connect
from tests.rows import (
    DAY_1,
    DAY_2,
    collect_multiset,
    dated,
    create_df,
    make_point_record,
    record,
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_unit_vectors(points):
    phi, lam = np.radians(np.reshape(points, (-1, 2))).T
    return np.column_stack(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
    )


def test_approx_distinct_id_counts_are_within_five_percent(spark, tables):
    exact = run_sql(
        tables,
        """SELECT snapshot_date, country, count(*), count(DISTINCT id),
                  (SELECT count(DISTINCT id) FROM brewery_snapshots
                   WHERE id <> '' AND snapshot_date <= own.snapshot_date
                     AND country IS NOT DISTINCT FROM own.country)
           FROM brewery_snapshots own WHERE id <> '' GROUP BY snapshot_date, country""",
    )
    estimated = {
        row[:2]: row[2:] for row in reports.approx_ids_to_date(spark, tables).collect()
    }
    assert len(estimated) == len(exact)
    for day, country, row_count, *distinct_counts in exact:
        assert estimated[day, country][0] == row_count
        assert estimated[day, country][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_sketches_merge_across_dates_regardless_of_duplicates_and_order(lake):
    def make_listings(day, start_id):
        ids_df = lake.spark.range(start_id, start_id + 60_000).select(
            F.col("id").cast("string")
        )
        return ids_df.withColumns({"snapshot_date": F.lit(day), "country": F.lit("X")})

    def get_latest_estimate():
        return sorted(estimates.ids_to_date(id_sketches_table(lake).read()).collect())[
            -1
        ][3:]

    write_id_sketches(lake, make_listings(DAY_1, 0))
    write_id_sketches(lake, make_listings(DAY_2, 30_000).coalesce(1))
    initial_estimate = get_latest_estimate()
    assert initial_estimate == pytest.approx((60_000, 90_000), rel=0.03)
    write_id_sketches(
        lake,
        make_listings(DAY_2, 30_000).union(make_listings(DAY_2, 30_000)).repartition(5),
    )
    assert get_latest_estimate() == initial_estimate


def test_approx_top_cities_finds_all_heavy_hitters(spark, tables):
    cities_sql = "SELECT country, state, city, count(*) FROM brewery_snapshots WHERE city IS NOT NULL"
    exact = {row[:3]: row[3] for row in run_sql(tables, f"{cities_sql} GROUP BY ALL")}
    total = sum(exact.values())
    estimated = {
        row[:3]: row[3] for row in reports.approx_top_cities(spark, tables).collect()
    }
    assert {
        city for city, row_count in exact.items() if row_count >= 0.005 * total
    } <= set(estimated)
    for city, row_count in estimated.items():
        assert (
            exact[city] >= 0.004 * total
            and abs(row_count - exact[city]) <= 0.001 * total
        )


def test_dominant_cities_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    city = (
        F.when(bucket < 5, "in")
        .when(bucket < 8, "out")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(1_000_000).select(F.lit("X"), F.lit(None).cast("string"), city)
    (actual,) = estimates.dominant_cities(df.toDF("country", "state", "city")).collect()
    assert actual == ("X", None, "in", pytest.approx(5000, abs=1000))


def test_city_size_quantile_rank_error_is_within_one_percent(spark, tables):
    sizes_by_date = dict(
        run_sql(
            tables,
            f"""WITH {ACCEPTED_CTE} SELECT snapshot_date, list(size) FROM (
                    SELECT snapshot_date, count(*) AS size FROM accepted WHERE city IS NOT NULL
                    GROUP BY snapshot_date, country, state, city) GROUP BY ALL""",
        )
    )
    quantiles = reports.approx_city_size_quantiles(spark, tables).collect()
    assert len(quantiles) == 5 * len(sizes_by_date)
    for day, percentile, city_count, size in quantiles:
        exact = np.array(sizes_by_date[day])
        assert city_count == len(exact) and size in exact
        assert (
            100 * (exact < size).mean() - 1
            <= percentile
            <= 100 * (exact <= size).mean() + 1
        )


def test_sample_is_stratified_by_country_and_weighted_to_population(spark, tables):
    columns = "country, id, brewery_type, latitude, longitude"
    population = run_sql(
        tables,
        f"WITH {POINTS_CTE} SELECT DISTINCT {columns} FROM points WHERE id <> ''",
    )
    sample = reports.map_sample(spark, tables).collect()
    assert len({row[:5] for row in sample} & set(population)) == len(sample)
    for country in {member[0] for member in population}:
        size = sum(member[0] == country for member in population)
        weights = [row.weight for row in sample if row.country == country]
        assert weights == [size / min(size, 200)] * min(size, 200)
    for brewery_type in {member[2] for member in population}:
        weight = sum(row.weight for row in sample if row.brewery_type == brewery_type)
        size = sum(member[2] == brewery_type for member in population)
        assert abs(weight - size) <= len(population) / 200


def test_sampling_is_uniform_and_deterministic(spark):
    brewery_types = ["micro"] * 7 + ["nano"] * 2 + ["large"]
    rows = [
        make_point_record(str(i), 1, 2, country=str(country), brewery_type=brewery_type)
        for country in range(1000)
        for i, brewery_type in enumerate(brewery_types)
    ]
    silver_df = create_df(spark, rows, RECORD_SCHEMA)
    sample_df = maps.sample_points(silver_df, per_country=3)
    assert list(collect_multiset(sample_df, "id").values()) == pytest.approx(
        [300] * 10, abs=55
    )
    resampled_df = maps.sample_points(silver_df.repartition(5), per_country=3)
    assert collect_multiset(resampled_df, "country", "id") == collect_multiset(
        sample_df, "country", "id"
    )


@pytest.mark.parametrize(
    ("query", "field"),
    [
        (models.predict_missing_type, "brewery_type"),
        (models.predict_missing_country, "country"),
    ],
)
def test_predictions_for_unlabelled_and_test_listings_use_training_labels(
    spark, tables, query, field
):
    listings = run_sql(
        tables,
        f"""SELECT id, CASE WHEN coalesce({field}, '') = '' THEN 'missing'
                            WHEN id[-1] IN ('0', '1', '2', '3') THEN 'test' END, {field}
            FROM brewery_snapshots WHERE id <> '' QUALIFY row_number()
                OVER (PARTITION BY id ORDER BY snapshot_date DESC, {FIELDS_NULLS_LAST}) = 1""",
    )
    predictions = query(spark, tables).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        row for row in listings if row[1]
    )
    assert {row[3] for row in predictions} <= {
        label for _, split, label in listings if not split
    }


def test_held_out_accuracy(spark, large_sample_dir):
    def compute_accuracy(query):
        held_out = [
            row for row in query(spark, large_sample_dir).collect() if row[1] == "test"
        ]
        return np.mean([row[2] == row[-1] for row in held_out])

    assert compute_accuracy(models.predict_missing_type) > 0.7
    assert compute_accuracy(models.predict_missing_country) > 0.97
    assert compute_accuracy(models.duplicate_pair_model) > 0.93


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    snapshots_df = SNAPSHOTS.read(spark, sample_dir)
    listings_df = get_latest_listings(snapshots_df).withColumn(
        "snapshot_date", F.lit(DAY_1)
    )
    masked_label = F.when(F.col("id").rlike("[0-3]$"), "hidden")
    for predict, label_col, output_col in [
        (imputation.suggest_types, "brewery_type", "predicted_type"),
        (imputation.suggest_countries, "country", "predicted_country"),
    ]:
        masked_df = listings_df.withColumn(
            label_col, masked_label.otherwise(F.col(label_col))
        )
        assert collect_multiset(
            predict(masked_df), "id", output_col
        ) == collect_multiset(predict(listings_df), "id", output_col)

    pairs_df = MATCH_LABELS.read(spark, sample_dir)
    silver_df = SILVER_STORE.read(spark, sample_dir)
    flipped_df = pairs_df.withColumn(
        "same_site", F.col("same_site") != (F.col("pair_id") % 4 == 0)
    )
    scores, flipped_scores = (
        dict(
            matching.score_pairs(labels_df, silver_df)
            .select("pair_id", "score")
            .collect()
        )
        for labels_df in (pairs_df, flipped_df)
    )
    assert flipped_scores == pytest.approx(scores, abs=1e-6)


def test_imputation_without_features_or_training_rows(spark):
    blank_row = dated(DAY_1, "blank", name=None, brewery_type=None, country=None)
    with_training_df = create_df(
        spark, [blank_row, dated(DAY_1, "a", country="Y")], DATED_RECORD_SCHEMA
    )
    assert collect_multiset(
        imputation.suggest_countries(with_training_df), "predicted_country"
    ) == {"Y": 1}
    without_training_df = create_df(spark, [blank_row], DATED_RECORD_SCHEMA)
    assert collect_multiset(
        imputation.suggest_types(without_training_df), "predicted_type"
    ) == {None: 1}


def test_non_training_pairs_with_known_ids_are_scored_once(spark, tables):
    expected = run_sql(
        tables,
        """SELECT pair_id, if(same_site IS NULL, 'unreviewed', 'test'), same_site FROM match_labels
           WHERE left_id IN (SELECT id FROM silver_store)
             AND right_id IN (SELECT id FROM silver_store)
             AND (same_site IS NULL OR pair_id % 4 = 0)""",
    )
    actual = models.duplicate_pair_model(spark, tables).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )


def test_pairs_get_default_score_without_training_data(spark):
    pairs_df = create_df(
        spark, [{"pair_id": 1, "left_id": "a", "right_id": "a"}], LABELLED_PAIR_SCHEMA
    )
    scored_df = matching.score_pairs(
        pairs_df, create_df(spark, [record("a")], RECORD_SCHEMA)
    )
    assert collect_multiset(scored_df, "score") == {0.5: 1}


def assert_low_cluster_inertia(centroids, points):
    vectors = to_unit_vectors(points)
    distinct_count = len(np.unique(vectors.round(12) + 0.0, axis=0))
    assert [row.cluster_no for row in centroids] == list(
        range(1, min(20, distinct_count) + 1)
    )
    assert centroids == sorted(
        centroids, key=lambda row: (row.center_longitude, row.center_latitude)
    )
    if not centroids:
        return
    sq_distances = (
        (vectors[:, None] - to_unit_vectors([row[1:3] for row in centroids])) ** 2
    ).sum(axis=2)
    nearest = sq_distances.argmin(axis=1)
    assert [row.point_count for row in centroids] == np.bincount(nearest).tolist()
    assert [row.cost for row in centroids] == pytest.approx(
        np.bincount(nearest, sq_distances.min(axis=1))
    )
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.1 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_clusters_cover_all_points(spark, tables):
    points = run_sql(
        tables, f"WITH {POINTS_CTE} SELECT latitude, longitude FROM points"
    )
    assert_low_cluster_inertia(
        sorted(models.map_cluster_centers(spark, tables).collect()), points
    )


def test_returns_twenty_centroids_when_most_points_share_one_grid_cell(spark):
    points = [(10 + i / 997, 20 + i**2 / 9973) for i in range(30)] + [(-70, -150)]
    silver_df = create_df(
        spark, [make_point_record("a", *point) for point in points], RECORD_SCHEMA
    )
    assert_low_cluster_inertia(
        sorted(clusters.cluster_centers(silver_df).collect()), points
    )


def test_clustering_logs_failure_to_converge(spark, caplog):
    silver_df = create_df(
        spark,
        [make_point_record("a", 10, longitude) for longitude in range(5)],
        RECORD_SCHEMA,
    )
    assert clusters.cluster_centers(silver_df, 2, max_passes=1).count() == 2
    assert "had not settled after 1 passes" in caplog.text
