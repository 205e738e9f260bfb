import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    broadcast_threshold,
    make_df,
    to_sorted_tuples,
)
from tidegauge.llm import jaccard
from tidegauge.llm.components import connected_components
from tidegauge.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    similar_pairs,
)
from tidegauge.llm.partenum import ShingleSets, compute_signatures


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, len(words) > 0))
    )


def find_similar_pairs(sets: dict[int, frozenset], threshold: float) -> list[tuple]:
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    scores = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return [
        (a, b, float(score))
        for a, b, score in scores
        if score >= Fraction(str(threshold))
    ]


def brute_force(texts: list, similarity: SimilarityConfig) -> list[tuple]:
    sets = {
        doc_id: shingles(text, similarity.width) for doc_id, text in enumerate(texts)
    }
    labels = list(sets)
    for a, b, _ in find_similar_pairs(sets, similarity.threshold):
        low, high = sorted([labels[a], labels[b]])
        labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = [f"new{rng.getrandbits(30)}"]
    return " ".join(words)


def make_near_duplicates() -> list:
    """Generate variants around the threshold, an edit chain, a large near-duplicate cluster and a shared passage."""
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for size in (4, 12, 40, 100, 300, 1000):
        original = generate_text(rng, size)
        texts += [
            apply_random_edits(original, rng, rng.randint(0, 1 + size // 30))
            for _ in range(8)
        ]
        texts += [original.upper(), " ".join(original.split()[: size * 9 // 10])]
    texts.append(generate_text(rng, 120))
    for _ in range(12):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    cluster_text = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 40_000)
    texts += [
        apply_random_edits(cluster_text, rng, rng.choice([1, 1, 2, 4]))
        for _ in range(200)
    ]
    texts += [f"{passage} {generate_text(rng, 20)}" for _ in range(20)] + [
        long_text,
        apply_random_edits(long_text, rng, 100),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_sets_exactly_at_threshold_share_a_signature(threshold):
    rng, sets = np.random.default_rng(9), []
    for n_common in [*range(1, 120)] * 12 + [500, 3000]:
        n_differing = int(n_common / threshold) - n_common
        n_left_only = int(rng.choice([0, rng.integers(n_differing + 1)]))
        hashes = rng.integers(2**64, size=n_common + n_differing, dtype=np.uint64)
        sets += [hashes[: n_common + n_left_only], hashes[n_left_only:]]
    signatures, set_ids = compute_signatures(
        ShingleSets(np.concatenate(sets), np.array(list(map(len, sets)))), threshold
    )
    signature_sets = [
        set(signatures[set_ids == set_id].tolist()) for set_id in range(len(sets))
    ]
    assert all(
        left & right for left, right in zip(signature_sets[0::2], signature_sets[1::2])
    )
    false_positives = sum(
        bool(left & right)
        for left, right in zip(signature_sets[1::2], signature_sets[2::2])
    )
    assert false_positives < 0.01 * len(sets) or threshold < 0.8


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8, block_load=20_000)],
    ids=str,
)
def test_groups_match_brute_force(spark, similarity):
    texts = make_near_duplicates()
    groups = find_similar_groups(
        documents(spark, texts, "hub component_id member"), similarity
    )
    assert_same_rows(groups, brute_force(texts, similarity))


def test_pairs_match_brute_force_with_broadcast_disabled(spark):
    texts = make_near_duplicates()
    sets = [shingles(text, 5) for text in texts]
    with broadcast_threshold(spark, 0):
        pairs, duplicates = similar_pairs(
            documents(spark, texts), SimilarityConfig(block_load=40_000)
        )
    assert_same_rows(
        pairs,
        find_similar_pairs(
            {sets.index(shingle_set): shingle_set for shingle_set in sets}, 0.8
        ),
    )
    assert to_sorted_tuples(duplicates) == [
        (n, sets.index(shingle_set))
        for n, shingle_set in enumerate(sets)
        if shingle_set and sets.index(shingle_set) != n
    ]


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of texts shuffled in each exact comparison pass."""
    original_compare, counts = jaccard._compare, []

    def compare_spy(docs, tiles, *args):
        counts.append(tiles.count())
        return original_compare(docs, tiles, *args)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    return counts


def test_recomputes_signatures_for_dissimilar_docs_with_shared_passage_without_losing_pairs(
    spark, sent
):
    rng = random.Random(12)
    similarity = SimilarityConfig(block_load=1200)
    passage = generate_text(rng, 34)
    texts = [f"{passage} {generate_text(rng, 66)}" for _ in range(700)]
    texts += [apply_random_edits(text, rng, 2) for text in texts[:300]]
    assert_same_rows(
        find_similar_groups(documents(spark, texts), similarity),
        brute_force(texts, similarity),
    )
    assert len(sent) > 2 and sum(sent) < 8 * len(texts)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, sent):
    rng = random.Random(10)
    original = generate_text(rng, 200)
    docs = documents(spark, [apply_random_edits(original, rng, 1) for _ in range(1500)])
    assert {
        row.component_id
        for row in find_similar_groups(
            docs, SimilarityConfig(block_load=14_000)
        ).collect()
    } == {0}
    assert len(sent) == 1 and sent[0] < 15 * 1500


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = [f"w{n}" for n in range(14)]
    longer = " ".join(words)
    at_threshold = " ".join(words[:12])
    unrelated = "something else entirely"
    rows = [
        (5, longer),
        (3, at_threshold),
        (3, at_threshold),
        (None, longer),
        (None, longer),
        (8, None),
        (9, None),
        (7, unrelated),
    ]
    docs = documents(spark, rows, "row stays count a.b")
    assert to_sorted_tuples(find_similar_groups(docs)) == to_sorted_tuples(
        [
            (5, 10, 3),
            (3, 8, 3),
            (3, 8, 3),
            (None, 10, None),
            (None, 10, None),
            (8, 0, 8),
            (9, 0, 9),
            (7, 1, 7),
        ]
    )
    assert to_sorted_tuples(drop_near_duplicates(docs)) == to_sorted_tuples(
        [(*row, *["mine"] * 4) for row in rows[2:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_long_path_forms_one_component(spark):
    path = random.Random(11).sample(range(-20, 40), 60)
    edges = make_df(
        spark,
        "a bigint, b bigint",
        [*zip(path, path[1:]), (50, 51), (51, 50), (60, 60), (None, 61)],
    )
    assert to_sorted_tuples(connected_components(edges)) == [
        *((node, -20) for node in range(-19, 40)),
        (51, 50),
    ]
