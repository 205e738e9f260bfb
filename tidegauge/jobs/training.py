"""Jobs that train boosted-tree classifiers on sparse samples, save them and score with them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import materialize, run_concurrently
from tidegauge.functions.dates import shift_month_key
from tidegauge.functions.sparse import KEY, TEXT
from tidegauge.operators.boosting import fit_model, prepare_training
from tidegauge.operators.psi import PSI_INSTABILITY_THRESHOLD
from tidegauge.operators.ranking import (
    class_totals,
    evaluate_groups,
    macro_average_metrics,
)
from tidegauge.operators.sparse import count_known_keys, key_drift
from tidegauge.operators.tree_growing import BoostingParameters
from tidegauge.operators.trees import count_node_visits, with_score
from tidegauge.sources.models import SavedModel, find_latest_model, save_model
from tidegauge.sources.versions import VersionedTable

DEFAULT_PARAMETERS = BoostingParameters()

_SCORED_SCHEMA = "sample_id bigint, test_type string, label int, score double"
_EXCLUDED_KEYS_SCHEMA = (
    "feature_key string, train_rows bigint, predict_rows bigint, psi_score double"
)


def train_classifier(
    samples: DataFrame,
    folder: str,
    parameters: BoostingParameters = DEFAULT_PARAMETERS,
    seed: int = 0,
    allowed_keys: DataFrame | None = None,
) -> tuple[SavedModel, DataFrame]:
    """Train on the labelled samples and save the model in ``folder``.

    A seeded 10% validation split is held out to choose the number of trees. Returns the saved model and the labelled
    samples with their ``held_out`` flag.
    """
    training_data = prepare_training(samples, parameters.max_bins, seed, allowed_keys)
    return (
        save_model(fit_model(training_data, parameters), folder),
        training_data.samples,
    )


def publish_tree_table(
    samples: DataFrame,
    folder: str,
    parameters: BoostingParameters = DEFAULT_PARAMETERS,
    seed: int = 0,
) -> DataFrame:
    """Train and save a model, and return its stored tree nodes with the ``row_count`` of labelled samples at each.

    The counts include the held-out samples and help identify rules with low support.
    """
    model, labelled_df = train_classifier(samples, folder, parameters, seed)
    node_counts_df = count_node_visits(labelled_df, model.trees(), F.lit(0)).drop(
        "group"
    )
    return (
        model.trees()
        .join(node_counts_df, ["tree_no", "node_no"], "left")
        .fillna({"row_count": 0})
    )


def train_score_evaluate(
    train_df: DataFrame,
    test_df: DataFrame,
    folder: str,
    parameters: BoostingParameters = DEFAULT_PARAMETERS,
    seed: int = 0,
) -> DataFrame:
    """Train, score the out-of-time samples, and return the stored scores with the mean AUC and KS across test groups.

    An existing model in ``folder`` is reused, so resuming an interrupted run does not retrain it.
    """
    spark = train_df.sparkSession
    model = find_latest_model(spark, f"{folder}/model")
    if model is None:
        model, _ = train_classifier(train_df, f"{folder}/model", parameters, seed)
    scored_df = VersionedTable(spark, f"{folder}/scores", _SCORED_SCHEMA).add(
        with_score(test_df, model.trees())
    )
    metrics = macro_average_metrics(evaluate_groups(scored_df)).first()
    return scored_df.select(
        "*",
        *[
            F.lit(metrics[name]).cast("double").alias(name)
            for name in ("avg_auc", "avg_ks")
        ],
    )


def search_parameters(
    samples: DataFrame,
    folder: str,
    param_grid: Sequence[BoostingParameters],
    seed: int = 0,
) -> DataFrame:
    """Fit every parameter set on the same split, save the best model, and return each set's validation scores.

    The best model has the highest ``valid_auc``, with ties broken by lower depth, then lower learning rate.
    ``setting`` is the index into ``param_grid``.
    """
    data_by_bins = {
        bins: prepare_training(samples, bins, seed)
        for bins in {params.max_bins for params in param_grid}
    }

    def fit_and_score(index: int):
        params = param_grid[index]
        training_data = data_by_bins[params.max_bins]
        model = fit_model(training_data, params)
        return model, with_score(
            training_data.samples.filter("held_out"), model.trees
        ).select(
            F.lit(index).alias("setting"),
            F.lit(params.max_depth).alias("max_depth"),
            F.lit(round(100 * params.learning_rate)).alias("rate_percent"),
            "sample_id",
            "label",
            "score",
        )

    models, score_dfs = zip(
        *run_concurrently(samples.sparkSession, fit_and_score, range(len(param_grid)))
    )
    scored_df = materialize(reduce(DataFrame.unionByName, score_dfs))
    auc_by_index = dict(
        evaluate_groups(scored_df, "setting").select("setting", "auc").collect()
    )
    aucs = [auc_by_index.get(index, 0.0) for index in range(len(param_grid))]
    best_index = min(
        range(len(param_grid)),
        key=lambda i: (-aucs[i], param_grid[i].max_depth, param_grid[i].learning_rate),
    )
    save_model(models[best_index], folder)
    valid_auc = F.get(F.lit(aucs), "setting")
    is_best = F.col("setting") == best_index
    return scored_df.select("*", valid_auc.alias("valid_auc"), is_best.alias("is_best"))


def walk_forward(
    samples: DataFrame,
    folder: str,
    cutoffs: Sequence[int],
    horizon_months: int = 6,
    parameters: BoostingParameters = DEFAULT_PARAMETERS,
    seed: int = 0,
) -> DataFrame:
    """Score the ``horizon_months`` starting at each cutoff with a model trained only on earlier samples.

    Scores are null if the training samples lack either class. A cutoff with a saved model is not retrained.
    """
    spark = samples.sparkSession

    def backtest(cutoff: int) -> DataFrame:
        train_df = samples.filter(F.col("ds") < cutoff)
        test_df = samples.filter(
            (F.col("ds") >= cutoff)
            & (F.col("ds") < shift_month_key(F.lit(cutoff), horizon_months))
        )
        num_positives, num_negatives = train_df.agg(*class_totals()).first()
        if num_positives and num_negatives:
            model_folder = f"{folder}/{cutoff}"
            model = (
                find_latest_model(spark, model_folder)
                or train_classifier(train_df, model_folder, parameters, seed)[0]
            )
            scored_df = with_score(test_df, model.trees())
        else:
            scored_df = test_df.withColumn("score", F.lit(None).cast("double"))
        return scored_df.select(
            "sample_id",
            "label",
            F.lit(cutoff).cast("bigint").alias("cutoff_ds"),
            F.lit(num_positives + num_negatives).cast("bigint").alias("train_rows"),
            "score",
        )

    return reduce(DataFrame.unionByName, run_concurrently(spark, backtest, cutoffs))


def retrain_on_stable_keys(
    train_df: DataFrame,
    test_df: DataFrame,
    folder: str,
    psi_threshold: float = PSI_INSTABILITY_THRESHOLD,
    parameters: BoostingParameters = DEFAULT_PARAMETERS,
    seed: int = 0,
) -> DataFrame:
    """Train without the feature keys that have drifted or are missing in ``test_df``, and score those samples.

    Excluded keys are stored with their PSI. ``stable_keys`` counts the remaining keys in each sample.
    """
    drift_df = materialize(key_drift(train_df, test_df))
    is_stable = F.coalesce(F.col("psi_score") <= psi_threshold, F.lit(False)) & (
        F.col("predict_rows") > 0
    )
    VersionedTable(
        train_df.sparkSession, f"{folder}/left_out", _EXCLUDED_KEYS_SCHEMA
    ).add(drift_df.filter(~is_stable))
    model, _ = train_classifier(
        train_df,
        f"{folder}/model",
        parameters,
        seed,
        drift_df.filter(is_stable).select(KEY),
    )
    scored_df = with_score(test_df.select("sample_id", "label", TEXT), model.trees())
    return scored_df.join(
        count_known_keys(test_df, model.dictionary()), "sample_id"
    ).select("sample_id", "label", F.col("known_keys").alias("stable_keys"), "score")
