"""Tests for partitioned tables, versioned tables and the shared folder."""

from types import SimpleNamespace

import pytest

from tests.support import make_df, to_sorted_tuples
from tidegauge.cluster import (
    SHARED_FOLDER_SETTING,
    new_run_folder,
    session_settings,
    get_shared_folder,
)
from tidegauge.sources.inputs import PACKED_OPTIONAL_COLUMNS, read_input
from tidegauge.sources.tables import (
    PSI_SCHEMA,
    get_packed_table,
    psi_table,
    quantile_table,
)
from tidegauge.sources.versions import VersionedTable, new_version


def test_special_partition_values_round_trip(spark, tmp_path):
    rows = [
        ("num0", [1.0], 202301, source)
        for source in ("", " a ", "007", "7", "A", "a", "a/b=c%20", "null", "汉")
    ]
    table = quantile_table(spark, str(tmp_path / "table [1]"))
    table.replace_partitions(make_df(spark, "bin_edges", rows))
    assert to_sorted_tuples(table.read()) == rows


def test_catalog_table_uses_dynamic_partition_overwrite(spark):
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    table = psi_table(spark, "monthly_psi")
    original_mode = spark.conf.get(mode_key)
    unchanged_row = ("num0", "x", None, 202301, "a")
    old_row = ("num0", "x", 1.0, 202301, "b")
    new_row = ("num1", "y", 2.0, 202301, "b")
    table.replace_partitions(make_df(spark, PSI_SCHEMA, [unchanged_row, old_row]))
    table.replace_partitions(make_df(spark, PSI_SCHEMA, [new_row]))
    assert to_sorted_tuples(table.read()) == [unchanged_row, new_row]
    assert spark.conf.get(mode_key) == original_mode


def test_missing_optional_columns_are_read_as_null(spark):
    make_df(
        spark, "ds string, source string, features string", [("202301", "a", "1_2")]
    ).createTempView("few_columns")
    expected = [(None, None, "1_2", 202301, "a", None)]
    assert (
        to_sorted_tuples(
            read_input(spark, "few_columns", "packed_features", PACKED_OPTIONAL_COLUMNS)
        )
        == expected
    )
    assert to_sorted_tuples(get_packed_table(spark, "few_columns").read()) == expected


def test_missing_table_is_read_as_empty_unless_required(spark, tmp_path):
    table = quantile_table(spark, str(tmp_path / "absent"))
    assert to_sorted_tuples(table.read()) == []
    with pytest.raises(FileNotFoundError):
        table.read(required=True)


def test_versioned_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.add(spark.range(0, 1))
    with pytest.raises(InterruptedError), new_version(spark, str(tmp_path)) as version:
        spark.range(5, 6).write.parquet(version.path)
        raise InterruptedError
    assert to_sorted_tuples(table.read()) == [(0,)]
    for _ in range(2):
        table.add(spark.range(1, 2), number=1)
    assert [
        to_sorted_tuples(df) for df in (table.read(), table.latest(), table.latest(1))
    ] == [[(0,), (1,)], [(1,)], [(0,)]]


def test_run_folder_is_under_configured_shared_folder():
    fake_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/checkpoints"
    )
    fake_session = SimpleNamespace(
        sparkContext=fake_context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert new_run_folder(fake_session, "psi").startswith("hdfs:///shared/psi-")


def test_shared_folder_has_no_local_fallback_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_session_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": 3, "spark.tidegauge.unset": "set"}
    with pytest.raises(InterruptedError), session_settings(spark, overrides):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
