"""Queries that train boosted-tree models and score with them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import new_run_folder, ensure_min_partitions
from tidegauge.functions.common import is_binary_label
from tidegauge.functions.sparse import TEXT
from tidegauge.jobs import training
from tidegauge.operators import trees
from tidegauge.operators.attribution import margin_shift_by_key
from tidegauge.operators.holdout import HOLDOUT_FRACTION, with_holdout
from tidegauge.operators.ranking import evaluate_groups
from tidegauge.operators.tree_growing import BoostingParameters
from tidegauge.sources.inputs import load

SEARCH_GRID = tuple(
    BoostingParameters(depth, rate) for depth in (3, 5) for rate in (0.1, 0.3)
)
WEIGHTED_TREES = BoostingParameters(max_depth=4, min_leaf_rows=5, positive_weight=3.0)


def _load_train_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load(spark, data_dir, "train_samples"))


def _load_predict_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load(spark, data_dir, "predict_samples"))


def train_validation_split(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_FRACTION, seed: int = 0
) -> DataFrame:
    """Flag a reproducible random fraction of the labelled rows as the holdout set."""
    labelled_samples = load(spark, data_dir, "train_samples").filter(
        is_binary_label("label")
    )
    return with_holdout(
        labelled_samples.select("sample_id", "ds", "label"), "sample_id", share, seed
    )


def stored_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's positive-class probability for each prediction sample."""
    samples = _load_predict_samples(spark, data_dir).select(
        "sample_id", "test_type", "label", TEXT
    )
    return trees.with_score(samples, load(spark, data_dir, "model_trees"))


def stored_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored model by computing AUC and KS on each test group's out-of-time samples."""
    eval_samples = _load_predict_samples(spark, data_dir).filter(
        is_binary_label("label") & F.isnotnull("test_type")
    )
    scored = trees.with_margin(
        eval_samples.select("test_type", "label", TEXT),
        load(spark, data_dir, "model_trees"),
    )
    return evaluate_groups(
        scored.withColumn("score", trees.comparable_margin("margin"))
    )


def stored_model_best_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each boosting round of the stored model on new labels to find the early-stopping round."""
    return trees.apply_early_stopping(
        trees.auc_by_round(
            _load_predict_samples(spark, data_dir), load(spark, data_dir, "model_trees")
        )
    )


def score_shift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the stored model's monthly shift in mean log-odds, relative to the training set, to feature keys."""
    model = load(spark, data_dir, "model_trees")
    return margin_shift_by_key(
        _load_train_samples(spark, data_dir),
        _load_predict_samples(spark, data_dir),
        model,
    )


def train_classifier_job(
    spark: SparkSession,
    data_dir: str,
    parameters: BoostingParameters = training.DEFAULT_PARAMETERS,
    seed: int = 0,
) -> DataFrame:
    """Train and save a classifier, then score the labelled input samples with the saved model."""
    run_dir = new_run_folder(spark, "model")
    model, samples = training.train_classifier(
        _load_train_samples(spark, data_dir), run_dir, parameters, seed
    )
    return trees.with_score(samples, model.trees())


def train_tree_table_job(
    spark: SparkSession,
    data_dir: str,
    parameters: BoostingParameters = WEIGHTED_TREES,
    seed: int = 0,
) -> DataFrame:
    """Train with class weights and publish the model as a node table with per-node row counts."""
    return training.publish_tree_table(
        _load_train_samples(spark, data_dir),
        new_run_folder(spark, "model"),
        parameters,
        seed,
    )


def train_score_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical samples, score the out-of-time samples and evaluate by test group."""
    run_dir = new_run_folder(spark, "model-cycle")
    return training.train_score_evaluate(
        _load_train_samples(spark, data_dir),
        _load_predict_samples(spark, data_dir),
        run_dir,
    )


def classifier_parameter_search(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[BoostingParameters] = SEARCH_GRID,
) -> DataFrame:
    """Run a hyperparameter search on a single validation split and save the best model."""
    run_dir = new_run_folder(spark, "model-search")
    return training.search_parameters(
        _load_train_samples(spark, data_dir), run_dir, settings
    ).drop("setting")


def walk_forward_retraining(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = (202307, 202401)
) -> DataFrame:
    """Backtest periodic retraining by scoring each half year with a model trained only on earlier months."""
    return training.walk_forward(
        _load_train_samples(spark, data_dir),
        new_run_folder(spark, "walk-forward"),
        cutoffs,
    )


def retrain_without_drifted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain using only stable feature keys and score the out-of-time samples."""
    run_dir = new_run_folder(spark, "stable-model")
    return training.retrain_on_stable_keys(
        _load_train_samples(spark, data_dir),
        _load_predict_samples(spark, data_dir),
        run_dir,
    )
