"""Tests for the named queries against the supplied datasets."""

import zlib
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpus import run_sql, token_ids
from tests.llm.test_neighbours import brute_force, compute_recall
from tests.support import assert_same_rows, data_dir, to_sorted_tuples
from tidegauge.llm import queries, queries_sql


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.001")


def tokenize_documents(
    folder: str, file_name: str, end_id: int
) -> list[tuple[int, list[int]]]:
    rows = to_sorted_tuples(run_sql(folder, "SELECT doc_id, text FROM documents"))
    return [(doc_id, token_ids(text, file_name, end_id)) for doc_id, text in rows]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.shared_line_report, queries_sql.SHARED_LINE_REPORT),
        (queries.quality_verdicts, queries_sql.QUALITY_MEASURES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, query, sql):
    expected = run_sql(data_dir("sf0.01"), sql)
    actual = (
        query(spark, data_dir("sf0.01")).toArrow().select(range(expected.num_columns))
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_packed_pieces_contain_every_token(spark, folder):
    pieces = queries.packed_pieces(spark, folder).collect()
    chunks = [
        (n, ids, start)
        for n, ids in tokenize_documents(folder, "byte_bpe_50k.json", 0)
        for start in range(0, len(ids), 1024)
    ]
    expected = [
        (n, start, len(ids[start:][:1024]), checksum(ids[start:][:1024]), len(ids))
        for n, ids, start in chunks
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert max(piece.offset + piece.length for piece in pieces) == 1024


def test_stored_token_ids_match_tokenizer_output(spark, folder):
    rows = tokenize_documents(folder, "word_bpe_49k.json", 2)
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(rows, starts)
    ]
    assert_same_rows(queries.stored_token_ids(spark, folder), expected)


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.document_grades],
    ids=lambda query: query.__name__,
)
def test_filters_keep_clean_and_drop_low_quality_documents(spark, query):
    predictions = dict(
        query(spark, data_dir("sf0.01")).select("doc_id", "kept").collect()
    )
    labels = to_sorted_tuples(
        run_sql(
            data_dir("sf0.01"), "SELECT doc_id, quality FROM labels WHERE toxic = 0"
        )
    )
    for quality in (0, 1):
        is_correct = [
            predictions[doc_id] == quality
            for doc_id, label in labels
            if label == quality
        ]
        assert sum(is_correct) > 0.9 * len(is_correct)


def test_mixture_token_shares_match_source_weights(spark):
    samples = queries.source_mixture(spark, data_dir("sf0.01")).collect()
    token_counts = Counter()
    for row in samples:
        token_counts[row.source, row.weight] += row.n_tokens
    assert all(
        count / token_counts.total() == pytest.approx(weight, abs=0.01)
        for (_, weight), count in token_counts.items()
    )


def test_nearest_embeddings_meet_recall_target(spark):
    vectors = dict(
        to_sorted_tuples(
            run_sql(data_dir("sf0.1"), "SELECT vec_id, embedding FROM embeddings")
        )
    )
    expected = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0])
    actual = to_sorted_tuples(queries.nearest_embeddings(spark, data_dir("sf0.1")))
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
