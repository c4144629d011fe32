"""Tests that tables preserve their data and recover from failed or interrupted writes."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from hoplake import scratch
from hoplake.errors import PartitionLayoutError
from hoplake.location import Location
from hoplake.schema import DATED_RECORD_SCHEMA, RECORD_SCHEMA, text_columns
from hoplake.sources import tables
from hoplake.sources.lake import Lake
from tests.rows import (
    DAY_1,
    DAY_2,
    collect_multiset,
    list_data_files,
    dated,
    create_df,
    record,
    write_parquet,
)

COUNTRIES = [
    "",
    " ",
    "007",
    "a/b",
    "..",
    "a=b%",
    "Côte",
    "x",
    "X",
    "*",
    "\0\n",
    "long" * 500,
]


class SimulatedCrash(BaseException):
    """Raised to simulate a process crash."""


@pytest.fixture
def split(lake):
    table = lake.split_table("silver", "split", RECORD_SCHEMA, "country")
    table.replace(records(lake, ("a", "X"), ("b", "Y"), ("c", "Z")))
    return table


def records(lake, *id_country_pairs):
    return create_df(
        lake.spark,
        [record(key, country=country) for key, country in id_country_pairs],
        RECORD_SCHEMA,
    )


def inject_task_failure(df):
    return df.repartition(2).withColumn(
        "name", F.raise_error(F.col("id")).cast("string")
    )


def inject_crash_before_rename(patch, rename_number):
    """Raise SimulatedCrash on the given rename (1-based) and all later ones, as a crashed process cannot continue."""
    rename_attempts = []
    original_move_to = Location.move_to

    def crashing_move_to(self, target):
        rename_attempts.append(self)
        if len(rename_attempts) >= rename_number:
            raise SimulatedCrash
        original_move_to(self, target)

    patch.setattr(Location, "move_to", crashing_move_to)


@pytest.mark.parametrize("file_format", tables.FILE_FORMATS)
def test_store_overwrites_existing_table_and_round_trips(lake, file_format):
    source_df = records(lake, *[("a", country) for country in [None, None, *COUNTRIES]])
    lake.store("gold", "copy", records(lake, ("old", "X")), file_format)
    location = lake.store("gold", "copy", source_df, file_format)
    assert location == f"{lake.root}/gold/copy"
    loaded_df = lake.load("gold", "copy", RECORD_SCHEMA, file_format)
    assert collect_multiset(loaded_df, *RECORD_SCHEMA.names) == collect_multiset(
        source_df, *RECORD_SCHEMA.names
    )


def test_json_round_trips_with_output_compression_enabled(lake, set_option):
    set_option("mapreduce.output.fileoutputformat.compress", "true")
    location = lake.store("gold", "copy", records(lake, ("a", "X")), "json")
    assert list(Path(location).glob("part-*.json.deflate"))
    assert collect_multiset(lake.load("gold", "copy", RECORD_SCHEMA, "json"), "id") == {
        "a": 1
    }


@pytest.mark.parametrize(
    ("layer", "name", "file_format"),
    [
        ("gold", "t", "csv"),
        ("platinum", "t", "json"),
        ("gold", "../t", "json"),
        ("gold", "", "json"),
    ],
)
def test_load_rejects_invalid_layer_name_or_format(lake, layer, name, file_format):
    with pytest.raises(ValueError):
        lake.load(layer, name, RECORD_SCHEMA, file_format)


def test_layer_location_can_be_overridden(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), {"gold": f"file://{tmp_path}/published"})
    lake.store("gold", "t", records(lake, ("a", "X")))
    assert (tmp_path / "published/t").is_dir()


def test_load_resolves_mixed_schemas_by_column_name_and_ignores_non_data_files(lake):
    table_dir = Path(lake.folder("silver", "mixed").uri)
    write_parquet(table_dir / "new.parquet", [{"id": "a", "city": "Port"}])
    write_parquet(table_dir / "older/old.parquet", [{"county": "Dale", "id": "b"}])
    (table_dir / "notes.txt").write_text("not a table")
    loaded_df = lake.load("silver", "mixed", text_columns("id", "city", "county"))
    assert set(loaded_df.collect()) == {("a", "Port", None), ("b", None, "Dale")}


def test_load_without_data_returns_empty_df_and_warns(lake, caplog):
    loaded_df = lake.load("silver", "nothing", RECORD_SCHEMA)
    assert loaded_df.count() == 0 and loaded_df.schema == RECORD_SCHEMA
    assert "no parquet data" in caplog.text


def test_arbitrary_strings_map_to_distinct_partitions(lake, split):
    split.replace(
        records(
            lake, *[(str(index), country) for index, country in enumerate(COUNTRIES)]
        )
    )
    assert len(split.folder.children()) == len(COUNTRIES)
    for index, country in enumerate(COUNTRIES):
        partition_df = split.read([country])
        assert collect_multiset(partition_df, "id", "country") == {
            (str(index), country): 1
        }
        assert len(partition_df.inputFiles()) == 1


def test_partition_overwrite_preserves_files_in_other_partitions(lake, split):
    unaffected_files = set(split.read(["Y", "Z"]).inputFiles())
    split.overwrite_splits(records(lake, ("d", "X"), ("e", "W")))
    assert set(collect_multiset(split.read(), "id")) == {"b", "c", "d", "e"}
    assert unaffected_files < set(split.read().inputFiles())


def test_replacing_partition_with_empty_df_drops_partition(lake):
    table = lake.split_table("silver", "dated", DATED_RECORD_SCHEMA, "snapshot_date")
    table.replace(
        create_df(lake.spark, [dated(DAY_1), dated(DAY_2)], DATED_RECORD_SCHEMA)
    )
    table.replace_splits(table.empty(), [DAY_1])
    assert [entry.name for entry in table.folder.children()] == [
        f"snapshot_date={DAY_2}"
    ]


@pytest.mark.parametrize(
    "write", ["replace", "overwrite_splits", "replace_splits", "append"]
)
def test_failed_write_leaves_data_files_unchanged(lake, split, write):
    files_before = list_data_files(split)
    extra_args = [["X", "Y"]] if write == "replace_splits" else []
    with pytest.raises(Exception, match="broken"):
        getattr(split, write)(
            inject_task_failure(records(lake, ("broken", "X"))), *extra_args
        )
    assert list_data_files(split) == files_before


@pytest.mark.parametrize("move", [1, 2, 3])
def test_table_replace_is_atomic_on_crash(lake, split, monkeypatch, move):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_rename(patch, move)
        split.replace(records(lake, ("new", "X")))
    assert set(collect_multiset(split.read(), "id")) == (
        {"new"} if move == 3 else {"a", "b", "c"}
    )


@pytest.mark.parametrize("move", range(1, 7))
def test_partition_replace_recovers_from_crash_without_data_loss(
    lake, split, monkeypatch, move
):
    def rewrite_partitions():
        updated_df = split.read(["X", "Y"]).withColumn("name", F.lit("rewritten"))
        split.replace_splits(updated_df, ["X", "Y", "Z"])

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_rename(patch, move)
        rewrite_partitions()
    assert {"a", "b"} <= set(collect_multiset(split.read(), "id"))
    rewrite_partitions()
    assert collect_multiset(split.read(), "id", "name") == {
        ("a", "rewritten"): 1,
        ("b", "rewritten"): 1,
    }


def test_partition_overwrite_rejects_table_with_unpartitioned_files(lake, split):
    write_parquet(f"{split.folder}/X.parquet", [record()], RECORD_SCHEMA)
    with pytest.raises(PartitionLayoutError):
        split.overwrite_splits(records(lake, ("d", "X")))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        materialized_df = scratch.materialize(spark.range(3))
        data_file = Location(spark, materialized_df.inputFiles()[0])
        assert scratch.get_shared_root(spark).removeprefix("file:") in data_file.uri
        assert materialized_df.count() == 3
    assert not data_file.exists()


def test_local_session_falls_back_to_local_path_without_setting_checkpoint_dir():
    spark_context = Mock(master="local[2]", getCheckpointDir=lambda: None)
    assert scratch.get_shared_root(
        SimpleNamespace(sparkContext=spark_context, conf={})
    ).startswith("file:")
    spark_context.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
