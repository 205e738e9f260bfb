"""Scalability tests for large, skewed tables: partition balance, broadcast thresholds and query plans."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    broadcast_threshold,
    count_plan_nodes,
    make_df,
    make_packed_df,
    get_query_plan,
    to_sorted_tuples,
)
from tidegauge.cluster import session_settings
from tidegauge.jobs import quantiles as quantile_jobs
from tidegauge.jobs.quantiles import store_quantiles
from tidegauge.operators.lookup import join_lookup
from tidegauge.operators.running import with_row_numbers, with_running_sums
from tidegauge.plans import (
    drift,
    drift_sql,
    enrichment,
    enrichment_sql,
    evaluation,
    features,
    quantiles,
    sparse,
    sparse_sql,
)
from tidegauge.sources.tables import get_packed_table


@pytest.fixture
def fixed_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_partition_fraction(df) -> float:
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def test_running_sums_match_sequential_sums(spark):
    rng = random.Random(10)
    amounts = {
        group: [rng.randint(-5, 2**30) for _ in range(size)]
        for group, size in {"a": 2000, None: 300}.items()
    }
    rows = [
        (group, position, amount)
        for group in amounts
        for position, amount in enumerate(amounts[group])
    ]
    input_df = make_df(spark, "name string, place int, n int", rows)
    result_df = with_running_sums(input_df.repartition(5), ["name"], ["place"], ["n"])
    running_sums = {
        group: list(accumulate(values)) for group, values in amounts.items()
    }
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [
            (g, position, n, running_sums[g][position], running_sums[g][-1])
            for g, position, n in rows
        ]
    )
    assert result_df.dtypes[:3] == input_df.dtypes


def test_row_numbering_spreads_large_group_across_partitions(spark, fixed_partitions):
    skewed_df = spark.range(40_000).select(
        F.lit("hot").alias("name"), (0.5 + F.col("id") * 1e-15).alias("score")
    )
    assert (
        max_partition_fraction(
            with_row_numbers(skewed_df, ["name"], ["score"], "place")
        )
        < 0.25
    )


def test_plan_contains_each_range_boundary_once_per_pass(spark):
    names_df = spark.range(50).select(F.format_string("name-%03d", "id").alias("name"))
    assert (
        get_query_plan(with_row_numbers(names_df, [], ["name"], "place")).count(
            "name-007"
        )
        == 2
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_large_lookup_uses_sort_merge_join_without_skew(spark, fixed_partitions, how):
    skewed_df = spark.range(8000).selectExpr(
        "id", "CASE WHEN id < 6000 THEN 0 WHEN id < 7900 THEN id END AS key"
    )
    lookup_df = spark.range(7000).selectExpr("id AS key", "-id AS found")
    with broadcast_threshold(spark, 1000):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert (
        "SortMergeJoin" in get_query_plan(joined_df)
        and max_partition_fraction(joined_df) < 0.25
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (drift.feature_bin_ratios, drift_sql.FEATURE_BIN_RATIOS),
        (sparse.sparse_vectors, sparse_sql.SPARSE_VECTORS),
        (sparse.unknown_feature_keys, sparse_sql.UNKNOWN_FEATURE_KEYS),
        (
            enrichment.enrichment_distinct_prompts,
            enrichment_sql.ENRICHMENT_DISTINCT_PROMPTS,
        ),
    ],
    ids=["boundaries", "dictionary", "known keys", "answers"],
)
@pytest.mark.parametrize("limit", [0, 300])
def test_results_match_sql_with_low_broadcast_threshold(
    spark, odd_dir, query, sql, limit
):
    with broadcast_threshold(spark, limit):
        assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_scan_uses_month_filter_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_query_plan(drift.psi_wide_by_month(spark, odd_dir))
    assert "In(ds, [202401,202402,202403,202404])" in plan
    assert "struct<features:string,ds:bigint,source:string>" in plan


def test_store_quantiles_prunes_partitions(spark, tmp_path):
    table = get_packed_table(spark, str(tmp_path / "features"))
    features_by_month = {202301: ["1"], 202302: ["2"]}
    table.replace_partitions(
        make_packed_df(spark, features_by_month, "app").union(
            make_packed_df(spark, features_by_month, "web")
        )
    )
    for file in tmp_path.glob("features/*/*/*.parquet"):
        if file.parent != tmp_path / "features/ds=202301/source=app":
            # Deliberately corrupt the file so the job fails unless its partition is pruned.
            file.write_text("corrupted")
    assert (
        store_quantiles(table.read(), str(tmp_path / "edges"), 202301, "app")
        .first()
        .quantiles
        == [1] * 9
    )


@pytest.mark.parametrize(
    "query",
    [
        drift.monthly_psi_job,
        drift.quantiles_then_psi_job,
        drift.psi_wide_by_month,
        drift.psi_scheduled_runs,
    ],
)
def test_drift_queries_prune_partitions(spark, tmp_path, query):
    features_by_month = dict.fromkeys(
        [202301, 202305, 202306, 202401, 202402, 202403], ["1", "2"]
    )
    table = get_packed_table(spark, f"{tmp_path}/packed_features.parquet")
    table.replace_partitions(make_packed_df(spark, features_by_month, "app_usage"))
    make_df(spark, "bin_edges", []).write.parquet(f"{tmp_path}/bin_edges.parquet")
    request = (1, 202305, "app_usage", None, None)
    make_df(spark, "monitor_runs", [request]).write.parquet(
        f"{tmp_path}/monitor_runs.parquet"
    )
    for file in tmp_path.glob("packed_features.parquet/ds=202301/*/*.parquet"):
        # Deliberately corrupt the file so the job fails unless its partition is pruned.
        file.write_text("corrupted")
    assert any(0.0 in row for row in to_sorted_tuples(query(spark, str(tmp_path))))


def test_date_range_filter_is_pushed_down_to_score_scan(spark, odd_dir):
    plan = get_query_plan(drift.score_psi_monthly(spark, odd_dir, months=7))
    assert "GreaterThanOrEqual(date_key,202305), LessThan(date_key,202313)" in plan


def test_vector_encoding_is_map_side_and_shuffles_only_rare_keys(spark, odd_dir):
    map_side_df = sparse.sparse_vectors(spark, odd_dir)
    assert (
        count_plan_nodes(map_side_df, "Scan") == 1
        and "Join" not in get_query_plan(map_side_df)
        and "Aggregate" not in get_query_plan(map_side_df)
    )
    assert get_query_plan(map_side_df).count("regexp_extract_all") == 1
    with broadcast_threshold(spark, 300):
        hybrid_df = sparse.sparse_vectors(spark, odd_dir)
    assert (
        count_plan_nodes(hybrid_df, "Scan parquet"),
        count_plan_nodes(hybrid_df, "Exchange"),
    ) == (0, 3)


@pytest.mark.parametrize("limit", [0, 10**6])
def test_feature_screening_scans_each_table_once(spark, odd_dir, limit):
    with broadcast_threshold(spark, limit):
        result_df = features.packed_feature_auc_ks(spark, odd_dir)
    result_df.collect()
    assert (
        get_query_plan(result_df).split("== Initial Plan ==")[0].count("Scan parquet")
        == 2
    )


def test_trailing_windows_are_expanded_after_shuffle(spark, odd_dir):
    result_df = quantiles.trailing_quarter_quantiles(spark, odd_dir)
    exchanges = [
        node
        for node in get_query_plan(result_df).split("\n\n")
        if ") Exchange" in node.partition("\n")[0]
    ]
    (value_exchange,) = [node for node in exchanges if " value#" in node]
    assert "ds#" not in value_exchange.partition("hashpartitioning")[2]


def test_wide_source_sketches_avoid_sort_based_aggregation_fallback(
    spark, tmp_path, monkeypatch
):
    fallback_counts = []

    def record_fallbacks(df):
        df.collect()
        partial_aggregate = df._jdf.queryExecution().executedPlan().child().child()
        fallback_counts.append(
            partial_aggregate.metrics().apply("numTasksFallBacked").value()
        )
        return df

    monkeypatch.setattr(quantile_jobs, "materialize", record_fallbacks)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        wide_df = make_packed_df(spark, {202301: ["_".join("1" * 260)] * 40})
        store_quantiles(wide_df, str(tmp_path / "edges"), 202301, "app", "sketch")
    assert fallback_counts == [0]


@pytest.mark.parametrize(
    "query",
    [
        quantiles.feature_deciles_exact,
        drift.psi_stability_summary,
        sparse.sparse_vectors,
        evaluation.roc_curve_points,
    ],
)
def test_core_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, odd_dir, query
):
    plan = get_query_plan(query(spark, odd_dir))
    assert not [
        keyword
        for keyword in (
            "Python",
            "InArrow",
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
        )
        if keyword in plan
    ]
