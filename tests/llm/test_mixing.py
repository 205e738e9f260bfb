import math
import random
from collections import Counter
from itertools import accumulate, groupby

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import broadcast_threshold, make_df, to_sorted_tuples
from tidegauge.llm.mixing import (
    build_sampling_schedule,
    plan_mixture,
    apply_sampling_schedule,
)

DOC_SIZES_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
SOURCE_TOKEN_TOTALS = {"web": 80_000, "books": 15_000, None: 4000, "code": 1000}


def plan_mixture_from_totals(spark, **kwargs):
    mixture = plan_mixture(
        make_df(
            spark, DOC_SIZES_SCHEMA, [(0, *row) for row in SOURCE_TOKEN_TOTALS.items()]
        ),
        **kwargs,
    )
    return mixture, {row.source: row for row in mixture.sources.collect()}


def test_exponent_achieves_target_entropy(spark):
    mixture, sources = plan_mixture_from_totals(spark, entropy_bits=1.5, max_epochs=100)
    norm = sum(total**mixture.exponent for total in SOURCE_TOKEN_TOTALS.values())
    expected = {
        name: total**mixture.exponent / norm
        for name, total in SOURCE_TOKEN_TOTALS.items()
    }
    assert {name: row.weight for name, row in sources.items()} == pytest.approx(
        expected
    )
    assert -sum(
        row.weight * math.log2(row.weight) for row in sources.values()
    ) == pytest.approx(1.5)
    assert sum(row.quota for row in sources.values()) == pytest.approx(100_000, abs=2)


def test_max_epochs_increases_exponent_or_redistributes_quota(spark):
    mixture, sources = plan_mixture_from_totals(
        spark, entropy_bits=9, max_epochs=3, budget=100_000
    )
    assert 0 < mixture.exponent < 1 and sources["code"].quota == 3000
    mixture, sources = plan_mixture_from_totals(spark, entropy_bits=9, max_epochs=3)
    quotas = {name: row.quota for name, row in sources.items()}
    assert mixture.exponent == 0 and quotas == {
        "web": 42_500,
        "books": 42_500,
        None: 12_000,
        "code": 3000,
    }
    assert all(
        row.weight == pytest.approx(row.quota / 100_000) for row in sources.values()
    )
    assert mixture.entropy_bits == pytest.approx(
        -sum(row.weight * math.log2(row.weight) for row in sources.values())
    )
    with pytest.raises(ValueError, match="cannot fill"):
        plan_mixture_from_totals(spark, max_epochs=3, budget=300_001)


def test_schedule_preserves_total_tokens_with_single_token_source(spark):
    rows = [
        *((n, "web" if n % 4 else "books", 10) for n in range(1000)),
        (1000, None, 1),
    ]
    samples = build_sampling_schedule(
        plan_mixture(make_df(spark, DOC_SIZES_SCHEMA, rows), max_epochs=4)
    ).collect()
    assert sum(row.n_tokens for row in samples) == pytest.approx(10_001, abs=20)
    sample_counts = Counter(row.doc_id for row in samples)
    assert sample_counts[1000] == max(sample_counts.values()) == 4
    assert sum(row.source == "books" for row in samples) > 300


def test_schedule_fills_each_quota_with_permuted_blocks(spark):
    rng = random.Random(16)
    rows = [
        (
            n,
            rng.choices(list(SOURCE_TOKEN_TOTALS), [12, 4, 2, 1])[0],
            rng.randint(1, 50),
        )
        for n in range(1500)
    ]
    rows += [
        (None, "code", 7),
        (None, "code", 7),
        (-1, "web", None),
        (-2, "web", 0),
        (-3, "long", 9000),
    ]
    doc_sizes = with_conflicting_columns(
        make_df(spark, DOC_SIZES_SCHEMA, rows), "key weight epoch uses"
    )
    mixture = plan_mixture(doc_sizes, entropy_bits=2.25)
    schedule = build_sampling_schedule(mixture, block_tokens=300)
    samples = sorted(schedule.collect(), key=lambda row: row.source_offset)

    for source in mixture.sources.collect():
        source_rows = [row for row in samples if row.source == source.source]
        assert [row.source_offset for row in source_rows] == [
            0,
            *accumulate(row.n_tokens for row in source_rows[:-1]),
        ]
        assert (
            source_rows[-1].source_offset
            < source.quota
            <= source_rows[-1].source_offset + source_rows[-1].n_tokens
        )
        sample_counts = Counter(row.doc_id for row in source_rows)
        counts = [
            sample_counts[doc_id]
            for doc_id, name, size in rows
            if name == source.source and size
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4
        block_keys = [
            block_key
            for block_key, _ in groupby((row.epoch, row.block) for row in source_rows)
        ]
        assert len(block_keys) == len(set(block_keys))
    first_epoch, second_epoch = (
        [row.block for row in samples if (row.source, row.epoch) == ("code", epoch)]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    assert to_sorted_tuples(
        build_sampling_schedule(
            plan_mixture(doc_sizes.repartition(5), entropy_bits=2.25), 300
        )
    ) == to_sorted_tuples(samples)
    sample_counts = Counter((row.doc_id, row.source) for row in samples)
    expected = [
        (*row, *["mine"] * 4) for row in rows for _ in range(sample_counts[row[:2]])
    ]
    assert to_sorted_tuples(
        apply_sampling_schedule(doc_sizes, schedule)
    ) == to_sorted_tuples(expected)
    with broadcast_threshold(spark, 2048):
        assert to_sorted_tuples(
            apply_sampling_schedule(doc_sizes, schedule)
        ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "a", 5), (2, "a", 6)], [(1, "a", 7), (2, "b", 7), (3, "c", 7)]],
    ids=len,
)
def test_balanced_corpus_samples_each_document_once(spark, rows):
    schedule = build_sampling_schedule(
        plan_mixture(make_df(spark, DOC_SIZES_SCHEMA, rows), max_epochs=1)
    )
    assert to_sorted_tuples(schedule.select("doc_id", "source", "n_tokens")) == rows
