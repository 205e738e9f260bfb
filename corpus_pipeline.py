"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is
staged as Parquet in shared storage and read back as the next stage's ``docs``, so losing an executor only recomputes
its part of one stage. All stages but the last return the ``documents`` schema; extra columns are dropped.

The first stage drops null and empty texts. After the third, rows are deduplicated by id. Null ids, languages and
sources pass through, and empty input produces empty output. A later stage that receives a null or empty text keeps it
as a single-token document (the end-of-text token). Texts are never truncated, and ties are broken by id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import ensure_min_partitions, write_staging_table
from tidegauge.llm import recipes
from tidegauge.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tidegauge.llm.mixing import apply_sampling_schedule
from tidegauge.llm.queries import load

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIXTURE_BUDGET_FRACTION = 0.95


def _select_documents(docs: DataFrame) -> DataFrame:
    return ensure_min_partitions(docs.select(*COLUMNS))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or unlike the high-quality examples in ``labels``."""
    classified = recipes.classify_document_quality(
        _select_documents(docs), load(spark, sf_dir, "labels")
    )
    return classified.filter("kept").select(*COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Drop documents that the removal leaves blank."""
    keep_condition = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    cleaned = recipes.remove_boilerplate(_select_documents(docs)).filter(keep_condition)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return drop_near_duplicates(
        _select_documents(docs), SimilarityConfig(width=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources towards tempered weights, keeping at least :data:`MIXTURE_BUDGET_FRACTION` of tokens.

    A one-epoch cap prevents duplicates: an exhausted source is kept in full, and its unused quota is redistributed.
    """
    docs = _select_documents(docs)
    return apply_sampling_schedule(
        docs,
        recipes.tempered_schedule(
            docs, max_epochs=1, min_share=MIXTURE_BUDGET_FRACTION
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per document chunk with its token ``ids``.

    :func:`tidegauge.llm.packing.assemble_sequences` builds padded sequences from these rows without needing the texts.
    """
    return recipes.pack_training_sequences(_select_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = load(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = write_staging_table(stage_fn(spark, docs, sf_dir), name)
    return docs
