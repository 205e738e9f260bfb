"""Queries that tokenize text and pack tokens into training blocks."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidegauge.cluster import new_run_folder, ensure_min_partitions
from tidegauge.jobs.corpus import store_corpus_blocks
from tidegauge.operators.packing import (
    BLOCK_LENGTH,
    pack_blocks,
    with_block_range,
    with_offsets,
)
from tidegauge.operators.tokenizing import (
    BatchEncoder,
    Tokenizer,
    encoder_from_json,
    piece_tokenizer,
    pretrained_tokenizer,
)
from tidegauge.sources.inputs import load
from tidegauge.sources.text_folders import read_text_folders, write_text_folders


def text_folder_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as folders of text files, and read back each line with its file name and line number."""
    output_dir = new_run_folder(spark, "corpus")
    write_text_folders(
        load(spark, data_dir, "corpus_lines"), output_dir, order="line_id"
    )
    return read_text_folders(spark, output_dir)


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load(spark, data_dir, "corpus_lines")).select(
        "line_id", "folder", "text"
    )


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each corpus line as token ids by longest match against the stored subword vocabulary."""
    return piece_tokenizer(load(spark, data_dir, "token_pieces"))(
        _load_lines(spark, data_dir)
    )


def tokenize_with_pretrained_model(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], BatchEncoder] | None = None,
) -> DataFrame:
    """Tokenize each corpus line with a user-supplied pretrained tokenizer.

    If ``load_model`` is omitted, the tokenizer is loaded from ``tokenizer.json`` in the ``tokenizer_files`` table.
    """
    if load_model is None:
        tokenizer_file = (
            load(spark, data_dir, "tokenizer_files")
            .filter("file_name = 'tokenizer.json'")
            .first()
        )
        if tokenizer_file is None:
            raise FileNotFoundError("tokenizer_files holds no tokenizer.json")
        load_model = partial(encoder_from_json, tokenizer_file.content)
    return pretrained_tokenizer(load_model)(_load_lines(spark, data_dir))


def corpus_blocks_job(
    spark: SparkSession,
    data_dir: str,
    tokenizer: Tokenizer | None = None,
    length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Store the training and evaluation text as labelled token blocks."""
    tokenizer = tokenizer or piece_tokenizer(load(spark, data_dir, "token_pieces"))
    lines = load(spark, data_dir, "corpus_lines")
    return store_corpus_blocks(
        lines, tokenizer, new_run_folder(spark, "blocks"), length
    )


def token_offsets(
    spark: SparkSession, data_dir: str, length: int = BLOCK_LENGTH
) -> DataFrame:
    """Compute each row's token offset and block range in the concatenated corpus, to trace blocks to source rows."""
    offsets = with_block_range(
        with_offsets(load(spark, data_dir, "token_lists"), [], ["seq_id"]), length
    )
    return offsets.select(
        "seq_id", "token_count", "start_offset", "first_block", "last_block"
    )


def pack_blocks_global(
    spark: SparkSession, data_dir: str, length: int = BLOCK_LENGTH
) -> DataFrame:
    """Pack the tokenized corpus into blocks in global order, dropping only the final partial block."""
    return pack_blocks(load(spark, data_dir, "token_lists"), [], ["seq_id"], length)


def pack_blocks_per_shard(
    spark: SparkSession, data_dir: str, length: int = 512
) -> DataFrame:
    """Pack each shard into blocks separately, so shards can be rebuilt independently."""
    return pack_blocks(
        load(spark, data_dir, "token_lists"), ["shard"], ["seq_id"], length
    )
