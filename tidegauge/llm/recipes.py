"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.line_dedup import drop_shared_lines
from tidegauge.llm.mixing import build_sampling_schedule, plan_mixture
from tidegauge.llm.packing import chunk_documents, pack_pieces
from tidegauge.llm.quality_rules import fit_log_ratios, evaluate_quality
from tidegauge.llm.tokens import Vocabulary, load_vocabulary, with_token_counts
from tidegauge.operators.lookup import broadcast_if_small

SEQUENCE_TOKENS = 1024


def _load_training_vocabulary(docs: DataFrame) -> Vocabulary:
    return load_vocabulary(docs.sparkSession, "byte_bpe_50k.json", end_id=0)


def classify_document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify quality, using documents labelled high quality and not labelled toxic as the reference set."""
    reference_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    reference_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(reference_ids), "doc_id", "left_semi"
    )
    return evaluate_quality(docs, fit_log_ratios(reference_docs, docs))


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """Deduplicate lines of 40+ characters found in 5+ documents, keeping them only in the one with the largest id."""
    return drop_shared_lines(docs, min_length=40, min_documents=5, keep="last")


def tempered_schedule(
    docs: DataFrame, max_epochs: float, min_share: float = 1.0
) -> DataFrame:
    """Build a sampling schedule that moves per-source token shares halfway to uniform, as measured by entropy.

    Rebalancing is limited by ``max_epochs``. The schedule totals at least ``min_share`` of the corpus token count.
    """
    docs_with_counts = with_token_counts(
        docs.select("doc_id", "source", "text"), _load_training_vocabulary(docs)
    )
    return build_sampling_schedule(
        plan_mixture(docs_with_counts, max_epochs=max_epochs, min_share=min_share)
    )


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning each chunk with its token ids and position."""
    return pack_pieces(
        chunk_documents(docs, _load_training_vocabulary(docs), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = chunk_documents(docs, _load_training_vocabulary(docs), SEQUENCE_TOKENS)
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(chunk_metadata, SEQUENCE_TOKENS)
