"""Tests for CSV I/O, scratch storage and warehouse tables. Malformed records are synthetic."""

import csv
import io
from datetime import date
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coverlake.operators.joins import join_lookup
from coverlake.sources import files
from coverlake.sources.export import IncompleteExportError, export_csv, read_export
from coverlake.sources.keyed_table import KeyedTable
from coverlake.sources.layouts import FLAGS_CSV, read_csv
from coverlake.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from coverlake.sources.tables import SCHEMAS
from coverlake.sources.warehouse import Warehouse
from tests.support import flag_row, reopened, collect_sorted_rows, settings, write_rows


def make_numbers_df(spark, *values):
    return spark.createDataFrame(list(zip(values)), "n int")


def test_read_csv_maps_columns_by_position_and_keeps_malformed_records(spark, tmp_path):
    lines = ["\ufeffWho;What", "007;Y", "", "8", "x;N;surplus", '"9";"a;b"', '10;""']
    (tmp_path / "flags.csv").write_bytes("\r\n".join(lines).encode())
    df = read_csv(spark, str(tmp_path), FLAGS_CSV)
    assert collect_sorted_rows(df) == [
        (None, "N"),
        (7, "Y"),
        (8, None),
        (9, "a;b"),
        (10, None),
    ]


def test_read_csv_skips_header_only_in_first_split_of_each_file(spark, tmp_path):
    for name in "ab":
        records = "".join(f'{number};"{name}""s"\n' for number in range(100))
        (tmp_path / name).write_text(f"number;flag\n{records}")
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 300,
        "spark.sql.files.openCostInBytes": 0,
    }
    with settings(
        spark, split_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        actual = collect_sorted_rows(read_csv(spark, str(tmp_path), FLAGS_CSV))
    assert actual == [(number, f'{name}"s') for number in range(100) for name in "ab"]


def test_export_round_trips_special_characters(spark, tmp_path):
    values = sorted(
        map("".join, product(["a", "\0", '"', "\\", ",", "\n", "\r", " "], repeat=3))
    )
    export_csv(
        spark.createDataFrame(zip(values, values), "a string, b string"), str(tmp_path)
    )
    actual_df = read_export(spark, str(tmp_path), {"a": "string", "b": "string"})
    assert collect_sorted_rows(actual_df) == list(zip(values, values))


def test_export_writes_standard_csv(spark, tmp_path):
    values = ["a,b", 'say "hi"', "back\\slash\\", " padded ", "two\nlines", "日本"]
    df = spark.createDataFrame(
        [(value, date(2024, 3, 4), True) for value in [*values, "", None]],
        "text string, day date, flag boolean",
    )
    export_csv(df.coalesce(1), str(tmp_path))
    (csv_path,) = tmp_path.glob("*.csv")
    content = csv_path.read_text(encoding="utf-8")
    assert [record["text"] for record in csv.DictReader(io.StringIO(content))] == [
        *values,
        "",
        "",
    ]
    assert content.endswith('\n"",2024-03-04,true\n,2024-03-04,true\n')


def test_export_overwrites_incomplete_export(spark, tmp_path):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "part-00000-old.csv").write_text("n\n1\n")
    with pytest.raises(IncompleteExportError):
        read_export(spark, str(tmp_path), {"n": "int"})
    for value in (2, 3):
        export_csv(make_numbers_df(spark, value), str(tmp_path))
    assert collect_sorted_rows(read_export(spark, str(tmp_path), {"n": "int"})) == [
        (3,)
    ]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            export_csv(make_numbers_df(spark, 1), str(target))
    assert notes_path.read_text() == "keep me"


def test_materialize_writes_to_checkpoint_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            materialized_df = materialize(make_numbers_df(spark, 1))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert collect_sorted_rows(materialized_df) == [(1,)]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(make_numbers_df(spark, 1))
    with scratch_scope(spark):
        scoped_files = materialize(make_numbers_df(spark, 2)).inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert collect_sorted_rows(unscoped_df) == [(1,)]


def test_checkpoint_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.replace("silver.t", make_numbers_df(spark, 1))
    for _ in range(3):
        warehouse.replace(
            "silver.t", warehouse.read("silver.t").selectExpr("n * 2 AS n")
        )
    assert collect_sorted_rows(spark.table(warehouse.catalog_name("silver.t"))) == [
        (8,)
    ]
    assert collect_sorted_rows(reopened(warehouse).read("silver.t")) == [(8,)]


def test_write_or_validation_failure_leaves_table_unchanged(spark, warehouse):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    warehouse.replace("silver.t", make_numbers_df(spark, 1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            "silver.t", make_numbers_df(spark, 2, 0).selectExpr("int(4 / n) AS n")
        )
    with pytest.raises(ValueError, match="2 rows"):
        warehouse.replace(
            "silver.t", make_numbers_df(spark, 3, 4), check=fail_validation
        )
    assert collect_sorted_rows(warehouse.read("silver.t")) == [(1,)]
    assert collect_sorted_rows(reopened(warehouse).read("silver.t")) == [(1,)]


def test_warehouse_path_supports_special_characters(spark, warehouse, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path / "a b+é's 100%"), warehouse.prefix)
    lookup_df = other_warehouse.replace(
        "silver.t", make_numbers_df(spark, 1).selectExpr("n", "'one' AS name")
    )
    assert collect_sorted_rows(
        join_lookup(make_numbers_df(spark, 1, 2), lookup_df, ["n"])
    ) == [(1, "one"), (2, None)]


def test_replace_does_not_modify_linked_files(spark, warehouse, tmp_path):
    path = write_rows(tmp_path / "flags.parquet", "secured_flags", [flag_row(1, "Y")])
    warehouse.link("bronze.flags", path, SCHEMAS["secured_flags"])
    warehouse.replace("bronze.flags", make_numbers_df(spark, 5))
    assert collect_sorted_rows(warehouse.read("bronze.flags")) == [(5,)]
    assert pq.read_table(path).to_pylist() == [flag_row(1, "Y")]


def test_small_upserts_do_not_rewrite_base_until_compaction(spark, warehouse):
    def make_versioned_df(version, *key_range):
        return spark.range(*key_range, numPartitions=1).withColumn(
            "version", F.lit(version)
        )

    def open_table(warehouse):
        return KeyedTable(
            warehouse, "silver.t", {"id": "bigint", "version": "int"}, ["id"]
        )

    table = open_table(warehouse)
    table.replace(make_versioned_df(1, 0, 10_000))
    base_files = warehouse.read("silver.t_base").inputFiles()
    for batch_df in (
        make_versioned_df(2, 0, 10),
        make_versioned_df(0, 5, 15),
        make_versioned_df(3, 9_000, 18_000),
    ):
        table.upsert(batch_df, ["version"])
    assert warehouse.read("silver.t_base").inputFiles() == base_files

    reopened_warehouse = reopened(warehouse)
    table = open_table(reopened_warehouse)
    table.upsert(make_versioned_df(4, 0, 1), ["version"])
    assert reopened_warehouse.read("silver.t_recent").isEmpty()
    counts_by_version = dict(
        collect_sorted_rows(table.read().groupBy("version").count())
    )
    assert counts_by_version == {1: 8_990, 2: 9, 3: 9_000, 4: 1}
