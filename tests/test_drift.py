"""Tests for binning, the Population Stability Index (PSI) and the jobs that store it."""

import random

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    broadcast_threshold,
    list_data_files,
    evaluate,
    make_df,
    make_packed_df,
    to_sorted_tuples,
)
from tidegauge.functions.bins import bin_label, bin_number
from tidegauge.jobs.drift import upsert_bin_counts, set_up_monitoring, store_monthly_psi
from tidegauge.jobs.drift_requests import request_ledger, run_requests
from tidegauge.operators import drift
from tidegauge.operators.binning import count_packed_bins
from tidegauge.operators.drift import (
    column_drift,
    month_over_month_drift,
    build_wide_report,
)
from tidegauge.operators.packed import DimensionError
from tidegauge.operators.quantiles import with_quantile_bins

MONTHS = {202301: ["1", "1", "3", "7", ""], 202302: ["1", "3", "3", "9"]}
EXPECTED_PSI = brute_force.psi([1, 1, 3, 7, None], [1, 3, 3, 9], [2, 5])


@pytest.fixture
def edges(spark):
    return make_df(
        spark, "bin_edges", [("num0", [2.0, 5.0], ds, "app") for ds in (202301, 202302)]
    )


@pytest.mark.parametrize("longest", [None, 3, 9])
def test_bin_number_counts_edges_at_or_below_value(spark, longest):
    cases = [
        (0, [1, 5, 9], "bin_0"),
        (1, [1, 5, 9], "bin_1"),
        (9, [1, 5, 9], "bin_3"),
        (1, [1, 1, 1], "bin_3"),
        (7, [], "bin_0"),
        (0.1, [0.1], "bin_0"),
        (16777219, [16777220.0], "bin_0"),
        (-0.0, [0], "bin_1"),
        (7, None, "Missing"),
        (None, [1], "Missing"),
    ]
    label_col = bin_label(bin_number("value", "edges", longest))
    assert evaluate(
        spark, "value double, edges array<float>, expected string", cases, label_col
    ) == [c[2] for c in cases]


def test_rejects_duplicate_edge_lists_for_same_feature(spark, edges):
    with pytest.raises(ValueError, match="more than one list"):
        count_packed_bins(make_packed_df(spark, MONTHS), edges.union(edges), 202301)


def test_psi_is_symmetric_and_zero_for_equal_distributions(spark, edges):
    packed_df = make_packed_df(spark, MONTHS | {202303: MONTHS[202302] * 3})
    report_df = build_wide_report(packed_df, edges, 202302, [202301, 202303, 202304])
    assert report_df.columns[2:] == [
        "psi_202302_202301",
        "psi_202302_202303",
        "psi_202302_202304",
    ]
    assert_same_rows(report_df, [("app", "num0", 0.356544941515, 0.0, None)])


def test_wide_report_can_be_sorted(spark, edges):
    packed_df = make_packed_df(spark, {202301: ["_" * 10]}, "b").union(
        make_packed_df(spark, {202301: ["_"]}, "a")
    )
    sort_keys = [
        row[:2]
        for row in build_wide_report(
            packed_df, edges, 202301, [202302], ordered=True
        ).collect()
    ]
    assert len(sort_keys) == 13 and sort_keys == sorted(sort_keys)


def test_column_drift_handles_string_periods_and_empty_input(spark, edges):
    rows = [
        (str(ds), brute_force.parse_int(field)) for ds in MONTHS for field in MONTHS[ds]
    ]
    for input_rows, expected_psi in ((rows, EXPECTED_PSI), ([], None)):
        df = make_df(spark, "month string, num0 int", input_rows)
        report_df = column_drift(df, ["num0"], "month", 202301, [202302], edges, "app")
        assert_same_rows(report_df, [("num0", "psi_202301_202302", expected_psi)])


@pytest.mark.parametrize("far_position", [9, 2**31 - 1])
def test_features_without_stored_edges_use_missing_bin(spark, far_position):
    edges_df = make_df(
        spark,
        "bin_edges",
        [(f"num{i}", [1.0] * (i % 5), 202301, "app") for i in (1, 4, far_position)],
    )
    counts_df = count_packed_bins(
        make_packed_df(spark, {202301: ["1_1_1_1_1_1"]}), edges_df, 202301
    )
    assert to_sorted_tuples(counts_df.select("position", "bin_no")) == list(
        enumerate([-1, 1, -1, -1, 4, -1])
    )


def test_scores_are_stored_as_one_delimited_file_per_partition(spark, edges, tmp_path):
    packed_df = make_packed_df(spark, MONTHS)
    store_monthly_psi(packed_df, edges, str(tmp_path), 202302, "app", 202303, 0)
    other_partition_files = list_data_files(tmp_path)
    for additional_months in (5, 2):
        scores_df = store_monthly_psi(
            packed_df, edges, str(tmp_path), 202301, "app", 202301, additional_months
        )

    expected = [
        ("num0", "psi_202301_202302", EXPECTED_PSI, 202301, "app"),
        ("num0", "psi_202301_202303", None, 202301, "app"),
    ]
    assert_same_rows(scores_df, expected)
    assert other_partition_files.items() <= list_data_files(tmp_path).items()
    (new_file,) = list_data_files(tmp_path).keys() - other_partition_files.keys()
    lines = sorted((tmp_path / new_file).read_text().splitlines())
    assert new_file.startswith("ds=202301/source=app/")
    assert lines[0].startswith("num0|psi_202301_202302|0.3565") and lines[1:] == [
        "num0|psi_202301_202303|\\N"
    ]


@pytest.mark.parametrize("months", [{202212: ["1"]}, {202301: ["1"], 202302: ["1_2"]}])
def test_missing_rows_or_mixed_field_counts_fail_before_write(
    spark, edges, tmp_path, months
):
    with pytest.raises(DimensionError):
        store_monthly_psi(
            make_packed_df(spark, months),
            edges,
            str(tmp_path / "psi"),
            202301,
            "app",
            202301,
        )
    assert not (tmp_path / "psi").exists()


def test_months_outside_window_are_not_validated(spark, edges, tmp_path):
    packed_df = make_packed_df(
        spark, {202301: ["1"], 202302: ["1_2"], 202303: ["1"], 202304: ["1_2"]}
    )
    scores_df = store_monthly_psi(
        packed_df, edges, str(tmp_path), 202301, "app", 202303, 0
    )
    assert to_sorted_tuples(scores_df) == [
        ("num0", "psi_202301_202303", 0.0, 202301, "app")
    ]


def test_monitoring_resumes_from_stored_edges(spark, tmp_path):
    args = (
        str(tmp_path / "quantiles"),
        str(tmp_path / "psi"),
        202301,
        "app",
        202302,
        0,
    )
    with pytest.raises(DimensionError):
        set_up_monitoring(make_packed_df(spark, MONTHS | {202302: ["1_2"]}), *args)
    files_before = list_data_files(tmp_path / "quantiles")

    (row,) = set_up_monitoring(make_packed_df(spark, MONTHS), *args).collect()

    assert files_before and list_data_files(tmp_path / "quantiles") == files_before
    assert row.quantiles == brute_force.deciles([1, 1, 3, 7])
    assert row.psi_score == pytest.approx(
        brute_force.psi([1, 1, 3, 7, None], [1, 3, 3, 9], row.quantiles)
    )


def test_requests_are_logged_and_processed_once_keeping_latest_scores(
    spark, edges, tmp_path
):
    packed_df = make_packed_df(spark, MONTHS | {202312: ["1_2"]})
    table_path = str(tmp_path / "psi")
    ledger_path = str(tmp_path / "ledger")
    requests = [
        (2, 202301, "app", "202302", 3),
        (3, 202301, "app", "2023-02", 3),
        (4, 202301, "app", "202302", -1),
        (5, 202301, "app", "202302", 0),
        (6, 202301, "App", "202302", 0),
        (7, 202301, "app", None, None),
    ]
    scores_df = run_requests(
        make_df(spark, "monitor_runs", requests),
        packed_df,
        edges,
        table_path,
        ledger_path,
        requests_per_step=3,
    )
    assert_same_rows(
        scores_df, [("num0", "psi_202301_202302", EXPECTED_PSI, 202301, "app")]
    )
    rejection_reasons = [
        row[-1] for row in to_sorted_tuples(request_ledger(spark, ledger_path).read())
    ]
    assert rejection_reasons == [
        None,
        "bad_start",
        "no_compare_months",
        None,
        "no_rows",
        "mixed_field_counts",
    ]

    files_before = list_data_files(tmp_path / "psi")
    late_request = (1, 202301, "app", "202302", 5)
    run_requests(
        make_df(spark, "monitor_runs", [late_request, *requests]),
        packed_df,
        edges,
        table_path,
        ledger_path,
    )
    assert list_data_files(tmp_path / "psi") == files_before
    assert request_ledger(spark, ledger_path).read().count() == 7


def test_upsert_bin_counts_is_idempotent(spark, edges, tmp_path):
    upsert_bin_counts(
        make_packed_df(spark, {202301: ["1", "3"]}),
        edges,
        202301,
        str(tmp_path),
        "first",
    )
    for _ in range(2):
        merged_df = upsert_bin_counts(
            make_packed_df(spark, {202301: ["1", ""]}),
            edges,
            202301,
            str(tmp_path),
            "late/1",
        )
        assert to_sorted_tuples(merged_df.select("bin_no", "cnt")) == [
            (-1, 1),
            (0, 2),
            (1, 1),
        ]


@pytest.mark.parametrize("limit", [0, 10**6])
def test_month_over_month_is_exact_for_varied_distributions_and_malformed_rows(
    spark, limit
):
    rng = random.Random(30)
    near_powers_of_two = [
        sign * 2**exponent + offset
        for sign in (-1, 1)
        for exponent in range(32)
        for offset in (-1, 0, 1)
    ]
    feature_domains = [
        range(-(2**31), 2**31),
        range(-70, 71),
        range(31, 35),
        range(1_700_000_000, 1_700_001_000),
        near_powers_of_two,
        [-(2**31), -(2**31) + 1, 2**31 - 2, 2**31 - 1],
        ["", "x", *[1000] * 30, *range(995, 1005)],
        [""],
    ]
    rows_by_month = {
        ds: [
            [str(rng.choice(domain)) for domain in feature_domains] for _ in range(300)
        ]
        for ds in (202311, 202312, 202401)
    }
    rows_by_month[202311] = [["", *row[1:]] for row in rows_by_month[202311]]
    rows_by_month[202312] += rows_by_month[202312][:40] + [[""], ["5", "33"]]
    packed_by_month = {
        ds: [None, *map("_".join, rows)] for ds, rows in rows_by_month.items()
    } | {202403: ["1_2"]}

    def get_feature_values(ds: int, position: int) -> list:
        return [
            brute_force.parse_int(row[position])
            for row in rows_by_month[ds]
            if position < len(row)
        ]

    expected = [
        (
            source,
            ds,
            f"num{i}",
            base_ds,
            brute_force.psi(
                base_values, get_feature_values(ds, i), brute_force.deciles(base_values)
            ),
        )
        for source in ("app", None)
        for base_ds, ds in [(202311, 202312), (202312, 202401)]
        for i, base_values in enumerate(
            get_feature_values(base_ds, position)
            for position in range(len(feature_domains))
        )
    ]
    with broadcast_threshold(spark, limit):
        assert_same_rows(
            month_over_month_drift(
                make_packed_df(spark, packed_by_month).union(
                    make_packed_df(spark, packed_by_month, None)
                )
            ),
            expected,
        )


def test_month_over_month_handles_empty_input_and_null_month(spark):
    assert to_sorted_tuples(month_over_month_drift(make_packed_df(spark, {}))) == []
    assert to_sorted_tuples(
        month_over_month_drift(make_packed_df(spark, {None: ["1000", "1001"]}))
    ) == [("app", None, "num0", None, 0.0)]


def test_month_over_month_ranks_only_values_near_deciles(spark, monkeypatch):
    ranked_row_counts = []

    def spy_with_quantile_bins(counts_df, *args):
        ranked_row_counts.append(counts_df.count())
        return with_quantile_bins(counts_df, *args)

    monkeypatch.setattr(drift, "with_quantile_bins", spy_with_quantile_bins)
    base_values, compare_values = (
        [round(start * 1.002**step) for step in range(5000)] for start in (1000, 1500)
    )
    result_df = month_over_month_drift(
        make_packed_df(
            spark,
            {
                202301: list(map(str, base_values)),
                202302: list(map(str, compare_values)),
            },
        )
    )
    assert_same_rows(
        result_df,
        [
            (
                "app",
                202302,
                "num0",
                202301,
                brute_force.psi(
                    base_values, compare_values, brute_force.deciles(base_values)
                ),
            )
        ],
    )
    assert ranked_row_counts[0] < len(base_values + compare_values) / 10
