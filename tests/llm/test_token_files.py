import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    unpack_token_ids,
)
from tests.support import to_sorted_tuples
from tidegauge.llm.rans import RansCoder, quantize
from tidegauge.llm.token_files import (
    read_checkpoints,
    read_token_files,
    write_token_files,
)
from tidegauge.llm.tokens import load_vocabulary

FILE = "word_bpe_49k.json"


@pytest.mark.parametrize(
    ("count", "alphabet"), [(0, 5), (1, 5), (700, 1), (1025, 2), (1_200_001, 70_000)]
)
def test_rans_round_trips_and_compresses_near_entropy(count, alphabet):
    symbols = np.random.default_rng(14).zipf(1.3, count) % alphabet
    counts = np.bincount(symbols, minlength=alphabet)
    coder = RansCoder(quantize(counts))
    states, words = coder.encode(symbols)
    assert (coder.decode(states, words, count) == symbols).all()
    assert 8 * words.nbytes <= 1.01 * -np.log2(counts[symbols] / count).sum()


def test_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="no frequency"):
        RansCoder(quantize(np.array([10**15, 0, 1]))).encode(np.array([0, 2, 1]))


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path):
    rng = random.Random(15)
    folder = str(tmp_path / "with space")
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 200)) for _ in range(200)),
        generate_text(rng, 30_000),
    ]
    rows = [(rng.randint(-(2**62), 2**62), text) for text in texts] + [
        (None, "no id"),
        (5, "a"),
        (5, "a"),
        (5, "b"),
    ]
    write_token_files(
        documents(spark, rows, "ids start part"),
        load_vocabulary(spark, FILE, 2),
        folder,
        2000,
    )

    actual = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, token_ids(text, FILE, 2)) for doc_id, text in rows]
    assert to_sorted_tuples(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in actual]
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in to_sorted_tuples(rows)
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    # Deliberately corrupt one block: reading it raises an error, but the other blocks remain readable.
    checkpoints = read_checkpoints(spark, folder)
    first_part = tmp_path / "with space" / "part-000000.rans"
    assert checkpoints.count() > checkpoints.select("part").distinct().count() > 1
    first_part.write_bytes(
        bytes(
            byte ^ (offset == 100)
            for offset, byte in enumerate(first_part.read_bytes())
        )
    )
    with pytest.raises(
        PythonException, match="block at byte 0: the block fails its checksum"
    ):
        read_token_files(spark, folder).collect()
    remaining = sorted(
        read_token_files(spark, folder, checkpoints.filter("start > 0")).collect(),
        key=lambda row: row.start,
    )
    assert 0 < len(remaining) < len(actual) and remaining == actual[-len(remaining) :]


def test_empty_table_writes_directory_without_blocks(spark, tmp_path):
    args = documents(spark, []), load_vocabulary(spark, FILE, 2), str(tmp_path / "out")
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path / "out")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
