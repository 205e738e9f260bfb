"""Pure-Python reference implementations of the library's logic, written for clarity and small inputs."""

import math
import re
from collections import Counter
from fractions import Fraction


def parse_int(field: str) -> int | None:
    match = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", field.strip(" \t\n\v\f\r"))
    if not match or not (match[2] or match[3]):
        return None
    number = int(f"{match[1]}0{match[2]}")
    return number if -(2**31) <= number < 2**31 else None


def deciles(values: list) -> list:
    ordered = sorted(value for value in values if value is not None)
    return [
        ordered[math.ceil(Fraction(j * len(ordered), 10)) - 1]
        for j in range(1, 10)
        if ordered
    ]


def are_near_deciles(boundaries: list, values: list) -> bool:
    """Return whether each boundary matches its decile within a relative rank error of 1/10,000."""
    ordered = sorted(value for value in values if value is not None)
    error, size = Fraction(1, 10_000), len(ordered)

    def get_allowed_values(quantile: Fraction) -> list:
        return ordered[
            max(math.floor((quantile - error) * size) - 1, 0) : math.ceil(
                (quantile + error) * size
            )
        ]

    within_tolerance = all(
        boundary in get_allowed_values(Fraction(j, 10))
        for j, boundary in enumerate(boundaries, 1)
    )
    return (
        within_tolerance
        and boundaries == sorted(boundaries)
        and len(boundaries) == (9 if ordered else 0)
    )


def psi(baseline: list, comparison: list, boundaries: list) -> float | None:
    def compute_bin_fractions(values: list) -> dict:
        bins = Counter(
            None if v is None else sum(edge <= v for edge in boundaries) for v in values
        )
        return {bin_id: count / len(values) for bin_id, count in bins.items()}

    a = compute_bin_fractions(baseline)
    b = compute_bin_fractions(comparison)
    terms = [
        (a[bin_id] - b[bin_id]) * math.log(a[bin_id] / b[bin_id])
        for bin_id in a
        if bin_id in b
    ]
    return sum(terms) if terms else None


def auc_ks(rows: list[tuple]) -> tuple[float, float]:
    """Compute AUC and the KS statistic from ``(label, score)`` rows by evaluating every pair and threshold."""
    valid_rows = [
        (label, s)
        for label, s in rows
        if label in (0, 1) and s is not None and math.isfinite(s)
    ]
    positives, negatives = (
        [s for label, s in valid_rows if label == target_label]
        for target_label in (1, 0)
    )
    thresholds = set(positives + negatives)
    if not positives or not negatives or len(thresholds) == 1:
        return 0.0, -1.0

    def rate(scores: list, threshold: float) -> float:
        return sum(score >= threshold for score in scores) / len(scores)

    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives)), max(
        rate(positives, t) - rate(negatives, t) for t in thresholds
    )


def entries(text: str | None) -> dict[str, float]:
    features = {}
    for token in (text or "").split(" "):
        match = re.fullmatch(
            r"([^:]*):([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", token
        )
        if match and math.isfinite(float(match[2])):
            features[match[1]] = 1e-6 if match[2] in ("0", "0.0") else float(match[2])
    return {key: value for key, value in features.items() if value}


def tree_leaf_weights(nodes: list[tuple], text: str | None) -> list[float]:
    """Return the sample's leaf weight for each tree, in boosting order."""
    features = entries(text)
    nodes_by_id = {tuple(node[:2]): node[2:] for node in nodes}

    def traverse(tree_id: int, node_id: int) -> float:
        key, threshold, default_left, weight = nodes_by_id[tree_id, node_id]
        goes_left = features[key] < threshold if key in features else default_left
        child_id = 2 * node_id + (1 if goes_left else 2)
        return (
            weight
            if key is None or (tree_id, child_id) not in nodes_by_id
            else traverse(tree_id, child_id)
        )

    return [
        traverse(tree_id, 0) for tree_id, node_id in sorted(nodes_by_id) if node_id == 0
    ]


def tokenize(text: str, vocabulary: dict[str, int]) -> list[int]:
    tokens = [1]
    while text:
        piece = max(
            (piece for piece in vocabulary if piece and text.startswith(piece)),
            key=len,
            default=text[0],
        )
        tokens.append(vocabulary.get(piece, 0))
        text = text[len(piece) :]
    return tokens


def blocks(token_lists: list[list], block_size: int) -> list[list]:
    tokens = [token for tokens in token_lists for token in tokens]
    return [
        tokens[end - block_size : end]
        for end in range(block_size, len(tokens) + 1, block_size)
    ]
