"""Queries that encode, validate and screen sparse features."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.cluster import materialize, new_run_folder, ensure_min_partitions
from tidegauge.jobs import encoding
from tidegauge.operators import sparse
from tidegauge.sources.inputs import load


def _load_train_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load(spark, data_dir, "train_samples"))


def _load_predict_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load(spark, data_dir, "predict_samples"))


def feature_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dictionary that maps each training feature key to its vector index."""
    return encoding.save_dictionary(
        _load_train_samples(spark, data_dir), new_run_folder(spark, "dictionary")
    )


def feature_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training dictionary, extend it with the prediction samples' keys, and map old indices to new ones."""
    dictionary_dir = new_run_folder(spark, "dictionary")
    encoding.save_dictionary(_load_train_samples(spark, data_dir), dictionary_dir)
    return encoding.refresh_dictionary(
        _load_predict_samples(spark, data_dir), dictionary_dir, "later samples"
    )


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the prediction samples as sparse vectors using the training dictionary's indices."""
    dictionary_df = materialize(
        sparse.build_dictionary(_load_train_samples(spark, data_dir))
    )
    return sparse.encode_vectors(_load_predict_samples(spark, data_dir), dictionary_df)


def training_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the labelled samples as one compressed sparse row (CSR) matrix that any trainer can read."""
    return encoding.save_matrix(
        _load_train_samples(spark, data_dir), new_run_folder(spark, "matrix")
    )


def sparse_token_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every training token that encoding would drop."""
    return encoding.quarantine_tokens(
        _load_train_samples(spark, data_dir), new_run_folder(spark, "rejected-tokens")
    )


def unknown_feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by month, how often prediction samples contain feature keys not seen in training."""
    known_keys_df = materialize(sparse.count_keys(_load_train_samples(spark, data_dir)))
    return sparse.build_unknown_key_report(
        _load_predict_samples(spark, data_dir), known_keys_df
    )


def sparse_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature key's drift (PSI) between the training and prediction samples."""
    return sparse.key_drift(
        _load_train_samples(spark, data_dir), _load_predict_samples(spark, data_dir)
    )


def sparse_key_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate AUC and KS for each feature key against the training labels."""
    return sparse.key_auc_ks(_load_train_samples(spark, data_dir))
