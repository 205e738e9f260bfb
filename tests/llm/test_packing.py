import random
from collections import Counter, defaultdict

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_tuples
from tidegauge.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from tidegauge.llm.tokens import load_vocabulary

FILE = "byte_bpe_50k.json"


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(5)
    packer = SumOfSquaresPacker(20)
    fill_levels = defaultdict(int)

    def compute_sum_of_squares(sequence_id: int, length: int) -> int:
        new_levels = fill_levels | {
            sequence_id: fill_levels.get(sequence_id, 0) + length
        }
        return sum(
            count**2
            for level, count in Counter(new_levels.values()).items()
            if level < 20
        )

    for length in rng.choices(range(1, 21), k=400):
        candidates = [
            sequence_id
            for sequence_id, level in [*fill_levels.items(), (len(fill_levels), 0)]
            if level + length <= 20
        ]
        best = min(
            (
                compute_sum_of_squares(sequence_id, length),
                -fill_levels.get(sequence_id, 0),
            )
            for sequence_id in candidates
        )
        sequence_id, offset = packer.place(length)
        assert (
            compute_sum_of_squares(sequence_id, length),
            -offset,
        ) == best and offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length


def test_packs_every_token_once_without_gaps(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(300)),
        generate_text(rng, 5000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one"), (4, "other text")]
    chunks = chunk_documents(
        documents(spark, rows, "ids start length"), load_vocabulary(spark, FILE, 0), 64
    )
    packed = pack_pieces(
        with_conflicting_columns(chunks, "offset shard"), 64, shard_pieces=200
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=9).collect()
    }

    actual, fill_levels = [], defaultdict(int)
    for chunk in sorted(packed.collect(), key=lambda row: row.offset):
        assert (chunk.offset, chunk.shard) == (fill_levels[chunk.sequence_id], "mine")
        fill_levels[chunk.sequence_id] += chunk.length
        ids = unpack_token_ids(sequences[chunk.sequence_id].ids)[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, ids))
    tokenized_docs = [(doc_id, token_ids(text, FILE, 0)) for doc_id, text in rows]
    expected = [
        (n, start, len(ids), ids[start : start + 64])
        for n, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    for sequence_id, size in fill_levels.items():
        padding = [] if size.bit_count() == 1 else [9] * (64 - size)
        assert (
            size <= 64
            and unpack_token_ids(sequences[sequence_id].ids)[size:] == padding
        )


def test_padding_is_small_and_independent_of_partitioning(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, 0, min(int(rng.lognormvariate(5.5, 0.9)) + 1, 1024))
        for doc_id in range(6000)
    ]
    chunks = make_df(spark, "doc_id bigint, start bigint, length bigint", rows)
    packed = to_sorted_tuples(pack_pieces(chunks, shard_pieces=3000))
    assert (
        to_sorted_tuples(pack_pieces(chunks.repartition(5), shard_pieces=3000))
        == packed
    )
    assert sum(row[2] for row in packed) / len({row[3] for row in packed}) > 0.97 * 1024


def test_empty_input_returns_no_sequences(spark):
    chunks = chunk_documents(documents(spark, []), load_vocabulary(spark, FILE, 0))
    assert assemble_sequences(pack_pieces(chunks)).collect() == []
