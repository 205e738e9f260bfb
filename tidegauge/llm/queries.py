"""Named queries that take ``(spark, data_dir)`` and run each operator on a full table with production settings.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizers are loaded from
``$TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import new_run_folder, ensure_min_partitions
from tidegauge.llm import recipes
from tidegauge.llm.batches import text_or_empty
from tidegauge.llm.grading import fit_grades, grade_documents
from tidegauge.llm.jaccard import SimilarityConfig, find_similar_groups
from tidegauge.llm.neighbours import build_index, search
from tidegauge.llm.token_files import read_token_files, write_token_files
from tidegauge.llm.tokens import load_vocabulary
from tidegauge.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``{data_dir}/{table}.parquet``. Queries fail if a required column is missing."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load(spark, data_dir, "documents"))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines removed from each document, with a digest of the remaining text."""
    cleaned = recipes.remove_boilerplate(_load_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within 1,024-token training sequences."""
    return recipes.build_packing_layout(_load_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is similar enough to high-quality documents to be kept."""
    classified = recipes.classify_document_quality(
        _load_documents(spark, data_dir), load(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return find_similar_groups(
        _load_documents(spark, data_dir), SimilarityConfig(width=3, threshold=0.9)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, read the packages back, and return each record's metadata."""
    folder = new_run_folder(spark, "web-archives")
    write_packages(ensure_min_partitions(load(spark, data_dir, "pages")), folder)
    pages = resolve_revisits(
        read_records(read_index(spark, folder)),
        payload_bytes=F.octet_length("payload").cast("long"),
        payload_digest=F.sha2("payload", 256),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (0 junk, 1 readable but toxic, 2 clean) and whether it is likely clean."""
    docs = _load_documents(spark, data_dir)
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    model = fit_grades(
        docs, load(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    )
    return grade_documents(docs, model, min_grade=2).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as entropy-coded token ids, read them back, and return each document's offset and checksum."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(
        _load_documents(spark, data_dir),
        load_vocabulary(spark, "word_bpe_49k.json", end_id=2),
        folder,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training schedule that rebalances the sources, with at most four epochs per source."""
    return recipes.tempered_schedule(_load_documents(spark, data_dir), max_epochs=4)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine, across all rows, for each embedding whose id is divisible by 50."""
    vectors = load(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5)
