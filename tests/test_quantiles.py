"""Tests for exact and sketch-based quantiles and the jobs that store them."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    data_dir,
    list_data_files,
    evaluate,
    make_df,
    make_packed_df,
    run_sql,
    to_sorted_tuples,
)
from tidegauge.functions.bins import float_at_or_below
from tidegauge.jobs.quantiles import (
    backfill_ledger,
    backfill_quantiles,
    store_quantiles,
)
from tidegauge.operators import quantiles
from tidegauge.operators.packed import DimensionError
from tidegauge.operators.quantiles import (
    exact_quantiles,
    sketched_quantiles,
    value_counts,
    with_quantile_bins,
)
from tidegauge.plans.quantiles import feature_quantiles_sketch_job
from tidegauge.plans.shared_sql import EXPLODED_FIELDS
from tidegauge.sources.tables import quantile_table


@pytest.fixture(scope="module")
def groups() -> dict[str, list]:
    rng = random.Random(1)
    small_groups = {f"size {n}": list(range(n)) for n in range(1, 22)}
    return small_groups | {
        "wide": [rng.randint(-(2**31), 2**31 - 1) for _ in range(60_000)]
        + [-(2**31), 2**31 - 1],
        "tied": [rng.choice([0, 0, 0, 1, None]) for _ in range(500)],
        "nulls": [None, None],
    }


def make_values_df(spark, groups: dict, value_type: str = "int"):
    return make_df(
        spark,
        f"name string, value {value_type}",
        [(name, v) for name, values in groups.items() for v in values],
    )


@pytest.mark.parametrize("kind", ["int", "double"])
def test_exact_quantiles_match_brute_force(spark, groups, kind):
    quantiles_df = exact_quantiles(
        make_values_df(spark, groups, kind), ["name"]
    ).select("name", "quantiles")
    assert dict(to_sorted_tuples(quantiles_df)) == {
        name: brute_force.deciles(values) for name, values in groups.items()
    }


def test_sketched_quantiles_stay_within_rank_error_bound(spark, groups):
    rows = sketched_quantiles(
        make_values_df(spark, groups).repartition(7), ["name"]
    ).collect()
    assert {
        row.name
        for row in rows
        if brute_force.are_near_deciles(row.quantiles, groups[row.name])
    } == set(groups)


def test_quantile_bins_count_edges_at_or_below_value(spark, groups):
    edges = {name: brute_force.deciles(values) for name, values in groups.items()}
    counts_df = value_counts(make_values_df(spark, groups), ["name"])
    for name, value, _, bin_no in to_sorted_tuples(
        with_quantile_bins(counts_df, ["name"])
    ):
        assert bin_no == (
            -1 if value is None else sum(edge <= value for edge in edges[name])
        )


def test_sketch_job_stores_approximate_deciles(spark, odd_dir):
    month_subquery = (
        f"(FROM {EXPLODED_FIELDS} WHERE ds = 202305 AND source = 'app_usage')"
    )
    sql = f"SELECT feature_index, list(value::FLOAT) FROM {month_subquery} GROUP BY ALL"
    for input_dir in (odd_dir, data_dir("sf0.01")):
        stored_rows = to_sorted_tuples(
            feature_quantiles_sketch_job(spark, input_dir).select(
                "feature_index", "quantiles"
            )
        )
        for (name, edges), (expected_name, values) in zip(
            stored_rows, to_sorted_tuples(run_sql(input_dir, sql)), strict=True
        ):
            assert name == expected_name and brute_force.are_near_deciles(edges, values)


def test_rerun_overwrites_only_target_orc_partition(spark, tmp_path):
    packed_df = make_packed_df(spark, {202301: ["1_2_3"], 202302: ["4_5_6"]})
    for ds in (202301, 202302):
        store_quantiles(packed_df, str(tmp_path), ds, "app")
    files_before = list_data_files(tmp_path)

    rerun_df = store_quantiles(
        make_packed_df(spark, {202302: ["16777217_x"]}), str(tmp_path), 202302, "app"
    )

    assert to_sorted_tuples(rerun_df) == [
        ("num0", [16777216.0] * 9, 202302, "app"),
        ("num1", [], 202302, "app"),
    ]
    unchanged_file, new_file = sorted(list_data_files(tmp_path))
    assert unchanged_file in files_before and unchanged_file.startswith(
        "ds=202301/source_name=app/"
    )
    assert new_file not in files_before and new_file.endswith(".orc")


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [([], "no rows"), ([None], "no rows"), (["1_2"] * 2000 + ["1_2_"], r"\[2, 3\]")],
)
def test_invalid_month_fails_before_write(spark, tmp_path, rows, complaint):
    with pytest.raises(DimensionError, match=complaint):
        store_quantiles(
            make_packed_df(spark, {202301: rows, 202302: ["1"]}),
            str(tmp_path / "table"),
            202301,
            "app",
        )
    assert not (tmp_path / "table").exists()


def test_backfill_skips_completed_partitions_and_overwrites_partial_writes(
    spark, tmp_path
):
    table_path = str(tmp_path / "table")
    ledger_path = str(tmp_path / "ledger")
    packed_df = make_packed_df(
        spark, {202301: ["1_2"], 202302: ["1", "1_2_3"], 202303: ["5_6"]}
    )
    backfill_quantiles(packed_df, table_path, ledger_path, before=202303)
    completed_files = list_data_files(tmp_path / "table")
    quantile_table(spark, table_path).replace_partitions(
        make_df(spark, "bin_edges", [("num0", [0.0], 202303, "app")])
    )

    result_df = backfill_quantiles(packed_df, table_path, ledger_path).selectExpr(
        "ds", "feature_index", "quantiles[0]"
    )

    assert to_sorted_tuples(result_df) == [
        (202301, "num0", 1),
        (202301, "num1", 2),
        (202303, "num0", 5),
        (202303, "num1", 6),
    ]
    assert (
        len(completed_files) == 1
        and completed_files.items() <= list_data_files(tmp_path / "table").items()
    )
    assert to_sorted_tuples(backfill_ledger(spark, ledger_path).read()) == [
        (202301, "app", "written", [2]),
        (202302, "app", "refused", [1, 3]),
        (202303, "app", "written", [2]),
    ]


def test_edges_round_down_to_nearest_float32(spark):
    rng = random.Random(13)
    float32_max = float(np.finfo(np.float32).max)
    magnitudes = [0.0, 1e-320, 1e-44, 1 - 1e-12, 1.0, 1 + 1e-12, 2 - 1e-7]
    magnitudes += [2 ** rng.uniform(-150, 127) for _ in range(500)]
    values = [sign * magnitude for magnitude in magnitudes for sign in (1, -1)]
    edges = evaluate(
        spark,
        "value double",
        [*values, 1e308, -1e308],
        float_at_or_below(F.col("value")),
    )
    assert all(
        edge <= value < float(np.nextafter(np.float32(edge), np.inf))
        for value, edge in zip(values, edges)
    )
    assert edges[-2:] == [float32_max, -float32_max]


def test_two_level_sketch_merge_stays_within_rank_error_bound(
    spark, groups, monkeypatch
):
    monkeypatch.setattr(quantiles, "SKETCHES_PER_MERGE", 2)
    values_by_group = {
        "wide": groups["wide"],
        "few": [3, None, 1, 2, 2],
        "none": [None] * 3,
    }
    values_df = make_df(
        spark,
        "name string, value int",
        [(name, value) for name in values_by_group for value in values_by_group[name]],
    )
    rows = sketched_quantiles(values_df.repartition(7), ["name"]).collect()
    assert sorted(row[:3] for row in rows) == [
        ("few", 5, 4),
        ("none", 3, 0),
        ("wide", 60_002, 60_002),
    ]
    assert all(
        brute_force.are_near_deciles(row.quantiles, values_by_group[row.name])
        for row in rows
    )
