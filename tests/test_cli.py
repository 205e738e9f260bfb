"""End-to-end tests for the CLI, from raw inputs to stored results."""

import pytest

from tests import brute_force
from tests.support import (
    make_df,
    make_packed_df,
    make_prompts_df,
    to_sorted_tuples,
    word_tokenizer_json,
)
from tidegauge.cli import build_parser, main


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str):
        """Run a CLI command, expanding ``@name`` to a path under ``tmp_path``."""
        args = build_parser().parse_args(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        )
        return args.run(spark, args)

    return run_command


def test_monitoring_from_raw_rows(spark, tmp_path, run):
    make_packed_df(
        spark, {202301: ["1", "2", "1_2"], 202302: ["2", "1"]}
    ).write.parquet(f"{tmp_path}/raw")
    make_df(spark, "monitor_runs", [(1, 202301, "app", "202302", 0)]).write.parquet(
        f"{tmp_path}/requests"
    )
    table_args = "--features @features --quantile-table @edges"
    partition_args = "--ds 202301 --source app"
    window_args = f"--psi-table @psi {partition_args} --ds-start 202301 --ds-len 1"

    run("load --raw @raw --features @features --quarantine @rejects")
    assert run(f"quantiles {table_args} {partition_args} --method sketch").count() == 1
    assert run(f"backfill {table_args} --ledger @backfilled").count() == 2
    for job in (
        f"psi {window_args}",
        f"monitor {window_args}",
        "requests --requests @requests --psi-table @all --ledger @done",
    ):
        assert to_sorted_tuples(
            run(f"{job} {table_args}").select("psi_between", "psi_score")
        ) == [("psi_202301_202302", 0.0)]


def test_training_scoring_and_evaluation(spark, tmp_path, run):
    rows = [(i, None, 202301, "all", f"a:{i % 2}", i % 2) for i in range(40)]
    make_df(spark, "predict_samples", rows).write.parquet(f"{tmp_path}/samples")
    with pytest.raises(FileNotFoundError):
        run("score --samples @samples --model @model --output @scores")
    assert (
        run(
            "train --samples @samples --model @model --max-rounds 2 --learning-rate 0.5"
        ).count()
        == 2
    )
    run("score --samples @samples --model @model --output @scores")
    assert to_sorted_tuples(run("evaluate --scores @scores --by-group")) == [
        ("all", 20, 20, 1.0, 1.0)
    ]


def test_missing_column_raises(spark, tmp_path, run):
    scores_df = make_df(
        spark, "test_type string, label int, prob double", [("all", 1, 0.5)]
    )
    scores_df.createOrReplaceTempView("misnamed")
    scores_df.write.parquet(f"{tmp_path}/misnamed")
    for location in ("misnamed", "@misnamed"):
        with pytest.raises(ValueError, match=r"lacks the columns \['score'\]"):
            run(f"evaluate --scores {location}")


def test_monitor_columns_detects_drift_between_adjacent_values_and_is_idempotent(
    spark, tmp_path, run
):
    base_scores = [i / 10 for i in range(1, 11)]
    compare_scores = [*base_scores, 0.5, 0.5, 0.7]
    rows = (
        [("20230115", score) for score in base_scores]
        + [("202302", score) for score in compare_scores]
        + [("20230199", 5.0)]
    )
    make_df(spark, "date_key string, risk double", rows).write.parquet(
        f"{tmp_path}/scores"
    )
    command = "monitor-columns --table @scores --columns risk --quantile-table @edges --psi-table @psi"
    for _ in range(2):
        (row,) = run(
            f"{command} --ds 202301 --source risk --ds-start 202302 --ds-len 0"
        ).collect()
        assert row.psi_score == pytest.approx(
            brute_force.psi(base_scores, compare_scores, base_scores[:9])
        )
    edges = spark.read.orc(f"{tmp_path}/edges").first().quantiles
    assert len({sum(edge <= score for edge in edges) for score in base_scores}) == 9


def test_sparse_rows_overwrites_existing_months(spark, tmp_path, run):
    packed_rows = [
        ("0_x_-7.9", 202301, "a b"),
        ("+05", 202301, "c"),
        ("1", 202302, "a b"),
    ]
    rows = [(1, None, *row, None) for row in packed_rows]
    make_df(spark, "packed_features", rows).write.parquet(f"{tmp_path}/raw")
    assert to_sorted_tuples(run("sparse-rows --features @raw --output @rows")) == [
        (1, 202301, 2, "a_b.num0:0 a_b.num2:-7 c.num0:5"),
        (1, 202302, 1, "a_b.num0:1"),
    ]
    assert to_sorted_tuples(
        run("sparse-rows --features @raw --output @rows --sources c")
    ) == [(1, 202301, 1, "c.num0:5")]


def test_scoring_with_tree_node_table(odd_dir, run):
    input_args = f"--samples {odd_dir}/predict_samples.parquet --trees {odd_dir}/model_trees.parquet"
    assert (
        run(f"score {input_args} --output @scores")
        .filter("score BETWEEN 0 AND 1")
        .count()
        == 120
    )


def test_enrich_accepts_view_with_only_prompt_column(spark, run):
    make_prompts_df(spark, "one", "one").select(
        "input_dimension"
    ).createOrReplaceTempView("questions")
    responses_df = run("enrich --prompts questions --output @answers --stand-in")
    assert (
        to_sorted_tuples(responses_df.select("source", "response"))
        == [("one", "Re:one")] * 2
    )


def test_blocks_with_tokenizer_file(tmp_path, run):
    (tmp_path / "books").mkdir()
    (tmp_path / "books/a.txt").write_text("low tide\nlow\n")
    (tmp_path / "words.json").write_text(word_tokenizer_json())
    blocks_df = run(
        "blocks --root @ --folders books --tokenizer-json @words.json --block-length 3 --output @blocks"
    )
    assert to_sorted_tuples(blocks_df) == [
        ("books", 0, [1, 2, 1], [1, 1, 1], [1, 2, 1])
    ]


def test_named_query_prints_result(spark, odd_dir, capsys):
    main(["--show", "1", "query", "shift_month_keys", "--data-dir", odd_dir])
    assert "next_month" in capsys.readouterr().out


def test_month_and_source_are_required(run):
    with pytest.raises(SystemExit):
        run("quantiles --features @features --quantile-table @edges --ds 202301")
