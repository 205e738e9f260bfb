import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    broadcast_threshold,
    count_plan_nodes,
    make_df,
    to_sorted_tuples,
)
from tidegauge.llm.selective_join import selective_join, build_bloom_predicate


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_bloom_filter_and_shuffle_strategies_match_plain_join(spark, how):
    rows = [
        *((n, f"text {n}") for n in range(300)),
        (None, "no id"),
        (7, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id int, text string", rows), "word bits"
    )
    lookup_df = make_df(
        spark,
        "doc_id bigint, verdict int",
        [*((n, 1) for n in range(0, 400, 7)), (7, 2), (None, 3)],
    )
    expected_df = docs.join(lookup_df, "doc_id", how)
    expected = to_sorted_tuples(expected_df)
    for threshold, uses_bloom_filter in (1 << 20, False), (64, True), (0, False):
        with broadcast_threshold(spark, threshold):
            joined_df = selective_join(docs, lookup_df, "doc_id", how)
        assert (count_plan_nodes(joined_df, "ArrowEvalPython") > 0) == uses_bloom_filter
        assert (
            joined_df.columns == expected_df.columns
            and to_sorted_tuples(joined_df) == expected
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(50_000).select(
        "id", F.struct("id", F.lit(None).cast("string").alias("source")).alias("key")
    )
    filtered_df = keys_df.filter(
        build_bloom_predicate(keys_df.filter("id % 10 = 0"), "key", words=1250)
    )
    assert filtered_df.filter("id % 10 = 0").count() == 5000
    assert filtered_df.filter("id % 10 > 0").count() < 0.02 * 45_000


def test_anti_join_with_empty_lookup_keeps_all_rows(spark):
    with broadcast_threshold(spark, 0):
        assert (
            selective_join(spark.range(3), spark.range(0), "id", "left_anti").count()
            == 3
        )
