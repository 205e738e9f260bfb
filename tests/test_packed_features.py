"""Tests for parsing, profiling and loading packed feature rows."""

from itertools import product

import pytest

from tests import brute_force
from tests.odd_tables import FIELDS
from tests.support import (
    data_dir,
    list_data_files,
    evaluate,
    make_df,
    make_packed_df,
    run_sql,
    to_sorted_tuples,
)
from tidegauge.cluster import session_settings
from tidegauge.functions.packed import feature_values, field_count, is_blank, parse_int
from tidegauge.jobs.loading import load_packed_rows, read_rejected_rows
from tidegauge.operators.packed import estimate_cardinality
from tidegauge.plans import features, features_sql
from tidegauge.sources.tables import get_packed_table


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_matches_reference_for_short_strings(spark, ansi):
    fields = FIELDS + [
        "".join(chars)
        for length in range(5)
        for chars in product("09.+- e", repeat=length)
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, "field string", fields, parse_int("field"))
    assert dict(zip(fields, parsed)) == {
        field: brute_force.parse_int(field) for field in fields
    }


def test_preserves_positions_of_blank_and_trailing_fields(spark):
    rows = ["1__-2.9_", "", None, "é_.5"]
    assert evaluate(spark, "f string", rows, feature_values("f")) == [
        [1, None, -2, None],
        [None],
        None,
        [None, 0],
    ]
    assert evaluate(spark, "f string", rows, field_count("f")) == [4, 1, None, 2]


def test_only_ascii_whitespace_is_blank(spark):
    fields = ["", " \t\n\v\f\r", "\xa0", " 1", "\x00"]
    assert evaluate(spark, "f string", fields, is_blank("f")) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_cardinality_estimates_are_close_to_exact_counts(spark, odd_dir):
    for input_dir in (odd_dir, data_dir("sf0.01")):
        exact_counts = to_sorted_tuples(
            run_sql(input_dir, features_sql.EXACT_FEATURE_CARDINALITY)
        )
        for actual, expected in zip(
            to_sorted_tuples(
                features.feature_cardinality_approximate(spark, input_dir)
            ),
            exact_counts,
            strict=True,
        ):
            assert actual[:4] == expected[:4]
            assert actual[4:] == pytest.approx(expected[4:], rel=0.05)


def test_cardinality_estimates_stay_accurate_beyond_sketch_size(spark):
    packed_df = spark.range(200_000).selectExpr(
        "id % 150000 AS user_id", "concat(id, '_7_') AS features"
    )
    high_cardinality, constant, blank = to_sorted_tuples(
        estimate_cardinality(packed_df, [])
    )
    assert high_cardinality == (
        0,
        200_000,
        False,
        pytest.approx(200_000, rel=0.05),
        pytest.approx(150_000, rel=0.05),
    )
    assert constant[:4] == (1, 200_000, True, 1)
    assert blank == (2, 0, True, 0, 0)


def test_load_quarantines_invalid_rows_and_rerun_overwrites_partitions(spark, tmp_path):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    raw_df = make_packed_df(
        spark, {202301: ["1_2", "1_2", "3", None], 202302: ["1", "1_"]}
    )

    def read_outputs() -> tuple[list, list]:
        loaded_df = get_packed_table(spark, table_path).read().select("ds", "features")
        return to_sorted_tuples(loaded_df), to_sorted_tuples(
            read_rejected_rows(spark, quarantine_path).select(
                "ds", "features", "reason"
            )
        )

    for _ in range(2):
        report_df = load_packed_rows(raw_df, table_path, quarantine_path)
        assert to_sorted_tuples(report_df) == [
            (202301, "app", 2, 2, 1, 1),
            (202302, "app", 2, 1, 0, 1),
        ]
        assert read_outputs() == (
            [(202301, "1_2"), (202301, "1_2"), (202302, "1_")],
            [
                (202301, None, "null_features"),
                (202301, "3", "wrong_dimension"),
                (202302, "1", "wrong_dimension"),
            ],
        )

    load_packed_rows(
        make_packed_df(spark, {202301: ["5_6"]}), table_path, quarantine_path
    )
    assert read_outputs() == (
        [(202301, "5_6"), (202302, "1_")],
        [(202302, "1", "wrong_dimension")],
    )


@pytest.mark.parametrize("in_catalog", [False, True])
def test_reload_clears_stale_partitions(spark, tmp_path, in_catalog):
    tables = [
        name if in_catalog else f"{tmp_path}/{name}"
        for name in ("reloaded_rows", "reloaded_rejects")
    ]
    initial_df = make_packed_df(
        spark, {202301: ["1", None], 202302: ["2", None]}, "it's a/b"
    )
    load_packed_rows(
        initial_df.union(
            make_packed_df(spark, {202301: ["3", None], 202302: ["4"]}, "")
        ),
        *tables,
    )
    reload_df = make_packed_df(spark, {202301: [None], 202302: ["5"]}, "it's a/b")
    load_packed_rows(
        reload_df.union(make_packed_df(spark, {202302: [None]}, "")), *tables
    )

    loaded_df, rejected_df = (
        spark.table(name) if in_catalog else spark.read.parquet(name) for name in tables
    )
    assert to_sorted_tuples(loaded_df.select("ds", "features")) == [
        (202301, "3"),
        (202302, "5"),
    ]
    assert to_sorted_tuples(rejected_df.select("ds", "source")) == [
        (202301, None),
        (202301, "it's a/b"),
        (202302, None),
    ]


def test_load_into_catalog_tables_preserves_earlier_months(spark):
    for ds in (202301, 202302):
        load_packed_rows(
            make_packed_df(spark, {ds: ["1", None]}), "loaded_rows", "rejected_rows"
        )
    for table_name in ("loaded_rows", "rejected_rows"):
        assert to_sorted_tuples(spark.table(table_name).select("ds")) == [
            (202301,),
            (202302,),
        ]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_load_splits_large_partition_of_identical_rows_across_tasks(spark, tmp_path):
    raw_df = make_df(
        spark,
        "packed_features",
        [{"features": "1", "ds": 202301, "source": "app"}] * 400,
    ).repartition(8)
    load_packed_rows(
        raw_df, str(tmp_path / "table"), str(tmp_path / "quarantine"), rows_per_file=50
    )
    assert len(list_data_files(tmp_path / "table")) > 2
    assert get_packed_table(spark, str(tmp_path / "table")).read().count() == 400
