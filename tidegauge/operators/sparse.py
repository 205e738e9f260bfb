"""Feature dictionaries, vectors and per-key reports for sparse text samples (``sample_id, libsvm_feature``).

A dictionary is a table of ``feature_key, feature_position, sample_count``. It grows with the data, so positions are
assigned in distributed slices, and a size check limits the portion sent to every task to a few megabytes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import materialize
from tidegauge.functions.bins import MISSING_BIN
from tidegauge.functions.common import ColumnOrName, is_binary_label
from tidegauge.functions.sparse import (
    KEY,
    TEXT,
    entries,
    distinct_keys,
    rejected_tokens,
)
from tidegauge.operators.lookup import (
    find_hot_keys,
    get_inline_limit,
    build_inline_lookup,
    join_lookup,
    size_in_bytes,
    sample_for_skew_detection,
)
from tidegauge.operators.psi import psi_from_paired_counts
from tidegauge.operators.quantiles import with_quantile_bins
from tidegauge.operators.ranking import auc_ks, class_totals
from tidegauge.operators.running import with_row_numbers, with_running_sums


def _look_up_keys(
    samples: DataFrame,
    columns: Sequence[ColumnOrName],
    lookup_df: DataFrame,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Select ``columns``, which explode each sample into its keys, and left-join ``lookup_df`` on the key."""
    skew_sample = sample_for_skew_detection(samples).select(*columns)
    return join_lookup(
        samples.select(*columns), lookup_df, [KEY], "left", lookup_bytes, skew_sample
    )


def _known(dictionary: DataFrame) -> DataFrame:
    return dictionary.select(KEY, F.lit(True).alias("known"))


def count_keys(samples: DataFrame, allowed_keys: DataFrame | None = None) -> DataFrame:
    """Count the samples containing each key as ``sample_count``, optionally restricted to ``allowed_keys``."""
    keys = samples.select(F.explode(distinct_keys(TEXT)).alias(KEY))
    counts = keys.groupBy(KEY).agg(F.count("*").alias("sample_count"))
    return (
        counts if allowed_keys is None else counts.join(allowed_keys, KEY, "left_semi")
    )


def _assign_key_positions(key_counts: DataFrame) -> DataFrame:
    indexed_df = with_row_numbers(
        materialize(key_counts), [], [KEY], "feature_position"
    )
    return indexed_df.select(KEY, "feature_position", "sample_count")


def build_dictionary(
    samples: DataFrame, allowed_keys: DataFrame | None = None
) -> DataFrame:
    """Index the samples' distinct keys from 0 in code-point order, optionally restricted to ``allowed_keys``."""
    return _assign_key_positions(count_keys(samples, allowed_keys))


def extend_dictionary(dictionary: DataFrame, samples: DataFrame) -> DataFrame:
    """Merge the keys of new samples into the dictionary and reindex. Existing keys keep their relative order."""
    union_df = dictionary.select(KEY, "sample_count").unionByName(count_keys(samples))
    return _assign_key_positions(
        union_df.groupBy(KEY).agg(F.sum("sample_count").alias("sample_count"))
    )


def _map_keys_to_positions(
    pairs: Column, get_position: Callable[[Column], Column]
) -> Column:
    """Map ``pairs`` to ``feature_position, value`` structs, dropping those with a null or negative position."""

    def encode_pair(pair: Column) -> Column:
        return F.struct(
            get_position(pair[KEY]).alias("feature_position"),
            pair["value"].alias("value"),
        )

    return F.filter(
        F.transform(pairs, encode_pair), lambda pair: pair["feature_position"] >= 0
    )


def _encode_with_rare_keys(
    samples: DataFrame, positions: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and ``vector``. Hot keys are looked up inline, so only rows with rare keys are shuffled."""
    parsed_df = materialize(samples.select(*keep_cols, entries(TEXT).alias("pairs")))
    skew_sample = sample_for_skew_detection(parsed_df).select(F.inline("pairs"))
    limit = get_inline_limit(samples.sparkSession)
    hot_keys = materialize(
        find_hot_keys(skew_sample, positions, [KEY], limit)
        .join(positions, KEY, "left")
        .fillna(-1)
    )
    get_position = build_inline_lookup(hot_keys, hot_keys.count())
    rare_pairs = F.filter("pairs", lambda pair: F.isnull(get_position(pair[KEY])))
    split_df = parsed_df.select(
        *keep_cols,
        _map_keys_to_positions(F.col("pairs"), get_position).alias("vector"),
        rare_pairs.alias("rare"),
    )

    exploded_df = split_df.select(
        *keep_cols, "vector", F.posexplode("rare").alias("nth", "pair")
    )
    rare_df = exploded_df.select(
        *keep_cols, "pair.*", F.when(F.col("nth") == 0, F.col("vector")).alias("vector")
    )
    matched_entry = F.when(
        F.isnotnull("feature_position"), F.struct("feature_position", "value")
    )
    merged_vector = F.concat(
        F.flatten(F.collect_list("vector")), F.collect_list(matched_entry)
    ).alias("vector")
    merged_df = (
        rare_df.join(positions.hint("merge"), KEY, "left")
        .groupBy(*keep_cols)
        .agg(merged_vector)
    )
    return split_df.filter(F.size("rare") == 0).drop("rare").unionByName(merged_df)


def encode_vectors(
    samples: DataFrame, dictionary: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Encode each sample as ``sample_id``, ``keep_cols``, ``vector_size``, ascending ``indices`` and ``vector_values``.

    Keys missing from the dictionary are dropped; a sample with no remaining keys gets two empty arrays. The text is
    parsed once, and samples are not shuffled if the dictionary is small enough to inline.
    """
    positions = dictionary.select(KEY, F.col("feature_position").cast("int"))
    keep_cols = ["sample_id", *keep_cols]
    num_keys, lookup_bytes = positions.agg(
        F.count("*"), size_in_bytes(positions)
    ).first()
    if lookup_bytes <= get_inline_limit(samples.sparkSession):
        vectors = samples.select(
            *keep_cols,
            _map_keys_to_positions(
                entries(TEXT), build_inline_lookup(positions, num_keys)
            ).alias("vector"),
        )
    else:
        vectors = _encode_with_rare_keys(samples, positions, keep_cols)
    return vectors.withColumn("vector", F.sort_array("vector")).select(
        *keep_cols,
        F.lit(num_keys).alias("vector_size"),
        F.col("vector.feature_position").alias("indices"),
        F.col("vector.value").alias("vector_values"),
    )


def count_known_keys(samples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the dictionary keys present in each sample, as ``known_keys`` by ``sample_id``."""
    flagged_df = _look_up_keys(
        samples, ["sample_id", F.inline_outer(entries(TEXT))], _known(dictionary)
    )
    return flagged_df.groupBy("sample_id").agg(
        F.count("known").cast("int").alias("known_keys")
    )


def build_csr_matrix(samples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode samples as a compressed sparse row matrix: vectors with ``label``, ``row_no`` and ``entry_offset``."""
    vectors = materialize(encode_vectors(samples, dictionary, ["label"]))
    counted_df = vectors.withColumns({"rows": F.lit(1), "entries": F.size("indices")})
    return with_running_sums(
        counted_df, [], ["sample_id"], ["rows", "entries"], slices=samples
    ).select(
        "sample_id",
        "label",
        (F.col("rows_through") - 1).alias("row_no"),
        (F.col("entries_through") - F.col("entries")).alias("entry_offset"),
        "indices",
        "vector_values",
    )


def find_rejected_tokens(samples: DataFrame) -> DataFrame:
    """Return one row per token that encoding would drop, with the rejection reason."""
    return samples.select("sample_id", F.inline(rejected_tokens(TEXT)))


def build_unknown_key_report(
    samples: DataFrame, dictionary: DataFrame, period_col: str = "ds"
) -> DataFrame:
    """Summarize the samples, keys and sample-key pairs that the dictionary does not cover, per period."""
    key = F.explode_outer(distinct_keys(TEXT)).alias(KEY)
    flagged_df = _look_up_keys(
        samples, [period_col, "sample_id", key], _known(dictionary)
    )
    per_sample_df = flagged_df.groupBy(period_col, "sample_id").agg(
        F.count("known").alias("known"),
        F.collect_list(F.when(F.isnull("known"), F.col(KEY))).alias("unknown"),
    )
    # Emit one row per unknown key in a sample, or a single row if the sample has none.
    exploded_df = per_sample_df.select(
        period_col, "known", F.posexplode_outer("unknown").alias("nth", KEY)
    )
    is_first_row = F.coalesce(F.col("nth") == 0, F.lit(True))
    known_pair_count = F.sum(F.when(is_first_row, F.col("known")))
    return exploded_df.groupBy(period_col).agg(
        F.count_if(is_first_row).alias("sample_count"),
        F.count_if(F.col("nth") == 0).alias("samples_with_unknown"),
        F.count_if(is_first_row & (F.col("known") == 0)).alias("samples_without_known"),
        F.count_distinct(KEY).alias("unknown_keys"),
        F.try_divide(F.count(KEY), F.count(KEY) + known_pair_count).alias(
            "unknown_share"
        ),
    )


def _with_absent_rows(
    counts: DataFrame, column: str, fill_value: float, totals: dict[str, int]
) -> DataFrame:
    """Sum the columns named in ``totals`` by key and ``column``, adding a row for samples that lack the key.

    That row holds the remainder of each total, which avoids cross-joining samples with keys.
    """
    is_subtotal = F.grouping(column) == 1
    sums = [
        F.when(is_subtotal, total - F.sum(name)).otherwise(F.sum(name)).alias(name)
        for name, total in totals.items()
    ]
    aggregated_df = counts.groupingSets([[KEY, column], [KEY]], KEY, column).agg(*sums)
    return aggregated_df.withColumn(column, F.coalesce(column, F.lit(fill_value)))


def key_drift(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    """Compute each training key's PSI between two sample sets, using its training deciles and a missing-value bin."""

    def explode_entries(samples: DataFrame, is_training: bool) -> DataFrame:
        return samples.select(
            F.inline(entries(TEXT)), F.lit(is_training).alias("is_training")
        )

    counts = (
        explode_entries(train_df, True)
        .unionByName(explode_entries(predict_df, False))
        .groupBy(KEY, "value")
        .agg(
            F.count_if("is_training").alias("base_cnt"),
            F.count_if(~F.col("is_training")).alias("cnt"),
        )
    )
    totals = {"base_cnt": train_df.count(), "cnt": predict_df.count()}
    bin_counts = _with_absent_rows(
        with_quantile_bins(counts, [KEY], "base_cnt"), "bin_no", MISSING_BIN, totals
    )

    def count_present(count_col: str) -> Column:
        return F.sum(F.when(F.col("bin_no") != MISSING_BIN, F.col(count_col)))

    drift_df = psi_from_paired_counts(
        bin_counts,
        [KEY],
        count_present("base_cnt").alias("train_rows"),
        count_present("cnt").alias("predict_rows"),
    )
    return drift_df.filter(F.col("train_rows") > 0).select(
        KEY, "train_rows", "predict_rows", "psi_score"
    )


def key_auc_ks(samples: DataFrame) -> DataFrame:
    """Compute univariate AUC and KS per key, using a score of 0 for labelled samples that lack the key."""
    labelled_df = samples.filter(is_binary_label("label"))
    totals = labelled_df.agg(*class_totals()).first().asDict()
    counts = (
        labelled_df.select("label", F.inline(entries(TEXT)))
        .groupBy(KEY, "value")
        .agg(*class_totals())
    )
    present_count = F.sum(
        F.when(F.col("value") != 0, F.col("pos") + F.col("neg"))
    ).alias("present_rows")
    metrics = auc_ks(
        _with_absent_rows(counts, "value", 0.0, totals), [KEY], present_count
    )
    return metrics.select(KEY, "present_rows", "auc", "ks")
