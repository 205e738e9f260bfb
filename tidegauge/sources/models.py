"""Model persistence. Each model version stores a feature dictionary, trees, per-round AUC and parameters."""

from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import run_concurrently
from tidegauge.operators.boosting import FittedModel
from tidegauge.operators.tree_growing import BoostingParameters
from tidegauge.sources import files
from tidegauge.sources.inputs import SCHEMAS
from tidegauge.sources.tables import conform_to_schema
from tidegauge.sources.versions import list_versions, new_version

DICTIONARY_SCHEMA = "feature_key string, feature_position bigint, sample_count bigint"

_PARAMETER_FIELDS = [
    f"{field.name} {'int' if field.type is int else 'double'}"
    for field in fields(BoostingParameters)
]
_ARTIFACT_SCHEMAS = {
    "dictionary": DICTIONARY_SCHEMA,
    "trees": SCHEMAS["model_trees"],
    "rounds": "round_no int, auc double, is_best boolean",
    "parameters": ", ".join([*_PARAMETER_FIELDS, "seed bigint"]),
}


@dataclass(frozen=True)
class SavedModel:
    """A committed model version, stored as plain Parquet so that any session can read it."""

    spark: SparkSession
    path: str

    def _part(self, name: str) -> DataFrame:
        return self.spark.read.schema(_ARTIFACT_SCHEMAS[name]).parquet(
            files.escape_glob(f"{self.path}/{name}")
        )

    def dictionary(self) -> DataFrame:
        return self._part("dictionary")

    def trees(self) -> DataFrame:
        """Return the tree nodes in the standard ``model_trees`` schema used for scoring."""
        return self._part("trees")

    def rounds(self) -> DataFrame:
        return self._part("rounds")

    def parameters(self) -> dict:
        return self._part("parameters").first().asDict()


def save_model(model: FittedModel, model_dir: str) -> SavedModel:
    """Save ``model`` as a new version in ``model_dir``."""
    spark = model.trees.sparkSession
    params = asdict(model.parameters) | {"seed": model.seed}
    artifacts = {
        "dictionary": model.dictionary,
        "trees": model.trees.coalesce(1),
        "rounds": model.rounds.coalesce(1),
        "parameters": spark.range(1, numPartitions=1).withColumns(
            {k: F.lit(v) for k, v in params.items()}
        ),
    }
    writers = {
        name: conform_to_schema(df, _ARTIFACT_SCHEMAS[name]).write
        for name, df in artifacts.items()
    }
    with new_version(spark, model_dir) as version:
        run_concurrently(
            spark, lambda name: writers[name].parquet(f"{version.path}/{name}"), writers
        )
    return SavedModel(spark, version.path)


def find_latest_model(spark: SparkSession, model_dir: str) -> SavedModel | None:
    """Return the latest committed model version in ``model_dir``, or ``None`` if there is none."""
    versions = list_versions(spark, model_dir)
    return SavedModel(spark, versions[-1].path) if versions else None
