"""Run the library's jobs from the command line.

A location containing a slash is treated as a path; anything else is a catalog table name.
"""

import argparse
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.chat import DEFAULT_MODEL
from tidegauge.functions.month_windows import DEFAULT_FURTHER_MONTHS, DEFAULT_START
from tidegauge.jobs import (
    corpus,
    drift,
    drift_requests,
    encoding,
    enrichment,
    loading,
    quantiles,
    training,
)
from tidegauge.operators import ranking, tokenizing
from tidegauge.operators.enrichment import ChatService
from tidegauge.operators.packing import BLOCK_LENGTH
from tidegauge.operators.tree_growing import BoostingParameters
from tidegauge.operators.trees import with_score
from tidegauge.plans.catalog import get_named_queries, get_query_descriptions
from tidegauge.plans.enrichment import STAND_IN
from tidegauge.sources.chat_clients import HttpChatClient
from tidegauge.sources.inputs import (
    PACKED_OPTIONAL_COLUMNS,
    get_optional_columns,
    is_path,
    read_input,
)
from tidegauge.sources.models import find_latest_model
from tidegauge.sources.tables import get_packed_table, quantile_table, write_parquet

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _read_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return get_packed_table(spark, args.features).read(required=True)


def _read_boundaries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return quantile_table(spark, args.quantile_table).read(required=True)


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw packed rows by month and source, and quarantine rows with the wrong field count."""
    raw_df = read_input(spark, args.raw, "packed_features", PACKED_OPTIONAL_COLUMNS)
    return loading.load_packed_rows(raw_df, args.features, args.quarantine)


def _cmd_quantiles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the decile boundaries of one month and source."""
    return quantiles.store_quantiles(
        _read_features(spark, args),
        args.quantile_table,
        args.ds,
        args.source,
        args.method,
    )


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill decile boundaries for every month and source not yet recorded in the ledger."""
    packed_df = _read_features(spark, args)
    return quantiles.backfill_quantiles(
        packed_df, args.quantile_table, args.ledger, args.before, method=args.method
    )


def _cmd_psi(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute and store monthly PSI against a base month, using its stored boundaries."""
    window_args = (args.ds, args.source, args.ds_start, args.ds_len)
    return drift.store_monthly_psi(
        _read_features(spark, args),
        _read_boundaries(spark, args),
        args.psi_table,
        *window_args,
    )


def _cmd_monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a base month's boundaries if missing, then compute and store PSI for later months."""
    window_args = (args.ds, args.source, args.ds_start, args.ds_len)
    return drift.set_up_monitoring(
        _read_features(spark, args), args.quantile_table, args.psi_table, *window_args
    )


def _cmd_monitor_columns(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store boundaries and monthly PSI for the score or feature columns of a wide table."""
    wide_df = (
        spark.read.parquet(args.table)
        if is_path(args.table)
        else spark.table(args.table)
    )
    window_args = (args.ds, args.source, args.ds_start, args.ds_len)
    return drift.monitor_columns(
        wide_df,
        args.columns,
        args.date_key,
        args.quantile_table,
        args.psi_table,
        *window_args,
    )


def _cmd_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process drift requests not yet recorded in the ledger."""
    inputs = (
        read_input(spark, args.requests, "monitor_runs"),
        _read_features(spark, args),
        _read_boundaries(spark, args),
    )
    return drift_requests.run_requests(*inputs, args.psi_table, args.ledger)


def _cmd_sparse_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge each user's packed features into one sparse row per month, for training and scoring."""
    packed_df = read_input(spark, args.features, "packed_features", ["phone_enc"])
    return encoding.store_sparse_rows(packed_df, args.output, args.months, args.sources)


def _cmd_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save a boosted-tree classifier, and show its held-out AUC after each tree."""
    params = BoostingParameters(
        **{
            field.name: getattr(args, field.name)
            for field in fields(BoostingParameters)
        }
    )
    samples_df = read_input(spark, args.samples, "train_samples", ["user_id", "ds"])
    model, _ = training.train_classifier(samples_df, args.model, params, args.seed)
    return model.rounds().orderBy("round_no")


def _cmd_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score samples with the latest saved model or a table of tree nodes, and write to a new Parquet folder."""
    if args.trees:
        trees_df = read_input(spark, args.trees, "model_trees")
    elif model := find_latest_model(spark, args.model):
        trees_df = model.trees()
    else:
        raise FileNotFoundError(f"{args.model} holds no finished model")
    samples_df = read_input(
        spark,
        args.samples,
        "predict_samples",
        get_optional_columns("predict_samples", "libsvm_feature"),
    )
    return write_parquet(with_score(samples_df, trees_df), args.output)


def _cmd_evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the mean AUC and KS over the test groups of a score table."""
    optional_columns = get_optional_columns(
        "model_scores", "test_type", "label", "score"
    )
    metrics_df = ranking.evaluate_groups(
        read_input(spark, args.scores, "model_scores", optional_columns)
    )
    return metrics_df if args.by_group else ranking.macro_average_metrics(metrics_df)


def _cmd_enrich(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Send prompts to a chat service and store the responses, resuming from any already stored."""
    client_factory = partial(HttpChatClient, args.url, args.token_variable)
    service = (
        STAND_IN
        if args.stand_in
        else ChatService(client_factory, model=args.chat_model, callers=args.callers)
    )
    job = (
        enrichment.enrich_distinct_prompts
        if args.distinct
        else enrichment.enrich_prompts
    )
    return job(
        read_input(spark, args.prompts, "prompt_inputs", ["prompt_id", "queued_at"]),
        service,
        args.output,
    )


def _blocks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn folders of text files into token blocks for language-model training."""
    if args.pieces:
        tokenizer = tokenizing.piece_tokenizer(
            read_input(spark, args.pieces, "token_pieces")
        )
    else:
        tokenizer_json = Path(args.tokenizer_json).read_text(encoding="utf-8")
        tokenizer = tokenizing.pretrained_tokenizer(
            partial(tokenizing.encoder_from_json, tokenizer_json)
        )
    return corpus.store_text_folder_blocks(
        spark, args.root, tokenizer, args.output, args.block_length, args.folders
    )


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    result_df = get_named_queries()[args.name](spark, args.data_dir)
    return write_parquet(result_df, args.output) if args.output else result_df


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidegauge", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="result rows to print (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")

    def add_command(
        name: str, handler: Command, *location_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in location_options:
            subparser.add_argument(f"--{option}", required=True, metavar="LOCATION")
        return subparser

    add_command("load", _cmd_load, "raw", "features", "quarantine")
    quantiles_parser = add_command(
        "quantiles", _cmd_quantiles, "features", "quantile-table"
    )
    backfill_parser = add_command(
        "backfill", _cmd_backfill, "features", "quantile-table", "ledger"
    )
    backfill_parser.add_argument(
        "--before", type=int, help="leave out this month and later ones"
    )
    psi_parser = add_command("psi", _cmd_psi, "features", "quantile-table", "psi-table")
    monitor_parser = add_command(
        "monitor", _cmd_monitor, "features", "quantile-table", "psi-table"
    )
    columns_parser = add_command(
        "monitor-columns", _cmd_monitor_columns, "table", "quantile-table", "psi-table"
    )
    columns_parser.add_argument(
        "--columns", nargs="+", required=True, help="the numeric columns to watch"
    )
    columns_parser.add_argument(
        "--date-key",
        default="date_key",
        help="the column with each row's yyyyMM or yyyyMMdd",
    )
    add_command(
        "requests",
        _cmd_requests,
        "requests",
        "features",
        "quantile-table",
        "psi-table",
        "ledger",
    )
    for subparser in (quantiles_parser, backfill_parser):
        subparser.add_argument(
            "--method", choices=sorted(quantiles.METHODS), default="exact"
        )
    for subparser in (quantiles_parser, psi_parser, monitor_parser, columns_parser):
        subparser.add_argument(
            "--ds", type=int, required=True, help="the base month, as yyyyMM"
        )
        subparser.add_argument("--source", required=True, help="the feature set")
    for subparser in (psi_parser, monitor_parser, columns_parser):
        subparser.add_argument(
            "--ds-start", default=DEFAULT_START, help="the first month of the window"
        )
        subparser.add_argument(
            "--ds-len",
            type=int,
            default=DEFAULT_FURTHER_MONTHS,
            help="its further months",
        )

    sparse_parser = add_command("sparse-rows", _cmd_sparse_rows, "features", "output")
    sparse_parser.add_argument(
        "--months", type=int, nargs="+", help="the months to replace (default: all)"
    )
    sparse_parser.add_argument(
        "--sources", nargs="+", help="the feature sets to merge (default: all)"
    )
    train_parser = add_command("train", _cmd_train, "samples", "model")
    train_parser.add_argument("--seed", type=int, default=0)
    for field in fields(BoostingParameters):
        train_parser.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )
    model_group = add_command(
        "score", _cmd_score, "samples", "output"
    ).add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--model", metavar="LOCATION", help="a folder written by the train job"
    )
    model_group.add_argument(
        "--trees",
        metavar="LOCATION",
        help="a model from elsewhere, with a row per node",
    )
    add_command("evaluate", _cmd_evaluate, "scores").add_argument(
        "--by-group", action="store_true", help="one row per group"
    )

    enrich_parser = add_command("enrich", _cmd_enrich, "prompts", "output")
    service_group = enrich_parser.add_mutually_exclusive_group(required=True)
    service_group.add_argument("--url", help="the chat-completion endpoint")
    service_group.add_argument(
        "--stand-in", action="store_true", help="a dry run that needs no network"
    )
    enrich_parser.add_argument(
        "--token-variable",
        help="the executors' environment variable with the bearer token",
    )
    enrich_parser.add_argument("--chat-model", default=DEFAULT_MODEL)
    enrich_parser.add_argument(
        "--callers",
        type=int,
        default=ChatService.callers,
        help="calls in flight at once",
    )
    enrich_parser.add_argument(
        "--distinct", action="store_true", help="ask once per distinct prompt"
    )

    blocks_parser = add_command("blocks", _blocks, "root", "output")
    tokenizer_group = blocks_parser.add_mutually_exclusive_group(required=True)
    tokenizer_group.add_argument(
        "--pieces",
        metavar="LOCATION",
        help="a vocabulary for longest-match tokenization",
    )
    tokenizer_group.add_argument(
        "--tokenizer-json", metavar="FILE", help="a pretrained tokenizer's definition"
    )
    blocks_parser.add_argument(
        "--folders",
        nargs="+",
        default=corpus.CORPUS_FOLDERS,
        help="the folders under the root",
    )
    blocks_parser.add_argument("--block-length", type=int, default=BLOCK_LENGTH)

    query_parser = add_command("query", _cmd_query, "data-dir")
    descriptions = get_query_descriptions()
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {description}" for name, description in descriptions.items()
    )
    query_parser.add_argument(
        "name", choices=descriptions, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument("--output", help="a new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("tidegauge").getOrCreate()
    start_time = time.monotonic()
    args.run(spark, args).show(args.show, truncate=100)
    print(f"Finished in {time.monotonic() - start_time:.1f} s")
