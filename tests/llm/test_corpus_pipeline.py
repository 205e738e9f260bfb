import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    token_ids,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_tuples
from tidegauge.cluster import write_staging_table
from tidegauge.llm.packing import assemble_sequences

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "this made-up footer stands at the end of a good many documents"


def write_tables(spark, data_dir, rows: list[tuple], high_quality_ids: range) -> str:
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, source, None) for doc_id, text, source in rows],
    )
    with_conflicting_columns(docs, "kept n_tokens n_dropped").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [*((doc_id, 1, 0) for doc_id in high_quality_ids), (None, None, None)]
    make_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    """Return each stage's output for a corpus with low-quality text, boilerplate, duplicates and one large source."""
    rng = random.Random(24)
    texts = [generate_text(rng, 100) + f"\n{FOOTER}" * (n < 10) for n in range(150)] + [
        generate_text(rng, 30_000)
    ]
    rows = [
        (n, text, "web" if n % 3 else ["books", None][n % 2])
        for n, text in enumerate(texts)
    ]
    rows += [
        (200, texts[20], "web"),
        (201, texts[21] + " and more", "web"),
        rows[22],
        (None, generate_text(rng, 50), None),
    ]
    rows += [(210 + n, texts[23], "web") for n in range(4)]
    # Add deliberately corrupted prose and edge-case texts.
    rows += [
        (300 + n, text, "web")
        for n, text in enumerate(
            [texts[30].upper().replace(" ", "!! "), *EDGE_CASE_TEXTS]
        )
    ]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, range(0, 151, 2)
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = write_staging_table(stage_fn(spark, docs, data_dir), name)
        assert (
            name == "packing"
            or docs.dtypes == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes
        )
        results[name] = docs.collect()
    return results


def get_doc_ids(rows: list) -> set:
    return {row.doc_id for row in rows}


def test_quality_filter_keeps_only_clean_documents(results):
    assert get_doc_ids(results["quality_rules"]) == {
        *range(151),
        200,
        201,
        210,
        211,
        212,
        213,
        None,
    }


def test_line_dedup_keeps_one_copy_of_shared_line(results):
    rows = results["line_dedup"]
    assert [row.doc_id for row in rows if FOOTER in row.text] == [9]
    assert get_doc_ids(results["quality_rules"]) - get_doc_ids(rows) == {
        23,
        210,
        211,
        212,
    }
    assert all(row.n_chars == len(row.text) for row in rows)


def test_keeps_one_document_per_duplicate_group(results):
    rows = results["jaccard_join"]
    assert get_doc_ids(results["line_dedup"]) - get_doc_ids(rows) == {200, 201} and len(
        rows
    ) == len(get_doc_ids(rows))


def test_mixing_downsamples_only_larger_sources(results):
    before = set(results["jaccard_join"])
    after = set(results["mixing"])
    assert after < before and len(after) == len(results["mixing"])
    assert None not in {row.source for row in before - after}


def test_single_document_source_has_minimal_effect_on_mixing(spark):
    text = generate_text(random.Random(25), 40)
    rows = [(n, text, None, "web" if n % 4 else "books", None) for n in range(400)]
    before, after = (
        corpus_pipeline.mix_sources(
            spark, make_df(spark, DOCUMENTS_SCHEMA, corpus), ""
        ).collect()
        for corpus in (rows, [*rows, (400, "rare", None, None, None)])
    )
    assert len(before) == pytest.approx(380, abs=1) and len(after) == pytest.approx(
        len(before), abs=2
    )
    assert {400, *range(0, 400, 4)} <= get_doc_ids(after) and len(after) == len(
        get_doc_ids(after)
    )


def test_packs_all_remaining_documents(results):
    sizes = [
        (row.doc_id, len(token_ids(row.text, "byte_bpe_50k.json", 0)))
        for row in results["mixing"]
    ]
    assert to_sorted_tuples(
        [(row.doc_id, row.doc_tokens) for row in results["packing"] if row.start == 0]
    ) == to_sorted_tuples(sizes)
    assert sum(row.length for row in results["packing"]) == sum(
        size for _, size in sizes
    )


def test_assembled_sequences_contain_every_token_id(spark, results):
    assembled = assemble_sequences(spark.createDataFrame(results["packing"])).collect()
    sequences = {row.sequence_id: unpack_token_ids(row.ids) for row in assembled}
    tokens_by_doc = {doc_id: [] for doc_id in get_doc_ids(results["packing"])}
    for chunk in sorted(results["packing"], key=lambda row: row.start):
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert tokens_by_doc == {
        row.doc_id: token_ids(row.text, "byte_bpe_50k.json", 0)
        for row in results["mixing"]
    }


@pytest.mark.parametrize(
    "function", [function for _, function in corpus_pipeline.STAGES[1:]]
)
def test_downstream_stages_preserve_edge_case_rows(spark, tmp_path, function):
    rows = [
        (None, "no id", None),
        *(
            (n, text, None)
            for n, text in enumerate(EDGE_CASE_TEXTS)
            if text != "one two\n"
        ),
    ]
    data_dir = write_tables(spark, tmp_path, rows, range(0))
    result = function(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert get_doc_ids(result.collect()) == {row[0] for row in rows}


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [], range(0))
        ).collect()
        == []
    )
