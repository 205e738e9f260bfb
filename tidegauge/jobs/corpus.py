"""Tokenize a text corpus and store it as token blocks for language-model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegauge.cluster import materialize
from tidegauge.operators.packing import BATCH_LINES, BLOCK_LENGTH, pack_lines
from tidegauge.operators.tokenizing import Tokenizer
from tidegauge.sources.tables import PartitionedTable
from tidegauge.sources.text_folders import scan_text_folders

CORPUS_FOLDERS = ("train_data", "eval_data")


def store_corpus_blocks(
    lines_df: DataFrame,
    tokenizer: Tokenizer,
    table: str,
    block_length: int = BLOCK_LENGTH,
    batch_lines: int = BATCH_LINES,
) -> DataFrame:
    """Pack ``folder, file_name, line_id, text`` rows into token blocks, write them and return the stored table.

    Each folder is packed separately and overwrites its own partition, so training and evaluation blocks never mix.
    """
    blocks_df = pack_lines(
        lines_df,
        ["folder"],
        ["file_name", "line_id"],
        tokenizer,
        block_length,
        batch_lines,
    )
    target_table = PartitionedTable(
        lines_df.sparkSession, table, blocks_df.schema.toNullable().toDDL(), ["folder"]
    )
    target_table.replace_partitions(blocks_df)
    return target_table.read()


def store_text_folder_blocks(
    spark: SparkSession,
    root: str,
    tokenizer: Tokenizer,
    table: str,
    block_length: int = BLOCK_LENGTH,
    folders: Sequence[str] = CORPUS_FOLDERS,
) -> DataFrame:
    """Run :func:`store_corpus_blocks` on the text files in ``folders`` under ``root``."""
    return store_corpus_blocks(
        materialize(scan_text_folders(spark, root, folders)),
        tokenizer,
        table,
        block_length,
    )
