"""File-based registry of training runs and the model versions registered from them."""

from __future__ import annotations

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from payrisk.models.forest import ForestModel
from payrisk.models.logistic import LogisticModel
from payrisk.operators.stage import is_saved_stage, load_pipeline, load_stage
from payrisk.sources.files import FilePath


class ModelRegistry:
    """``runs/<id>`` stores a run's metrics, models and preprocessing; ``versions/<number>`` points to one model."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = FilePath(spark, path)

    def run_folder(self, run_id: str) -> FilePath:
        return self._root / f"runs/{run_id}"

    def run_metrics(self, run_id: str) -> DataFrame:
        return self._spark.read.parquet(str(self.run_folder(run_id) / "metrics"))

    def run_model(self, run_id: str, family: str) -> Model:
        return load_stage(
            self._spark, str(self.run_folder(run_id) / f"models/{family}")
        )

    def versions(self) -> dict[int, dict[str, str]]:
        """Return the ``run_id`` and ``family`` of every registered version."""
        versions_dir = self._root / "versions"
        return {
            int(name): (versions_dir / f"{name}/model.json").read_json()
            for name in versions_dir.entries()
        }

    def register(self, run_id: str, family: str) -> int:
        """Register a run's model under the next version number, or return its version if already registered."""
        versions = self.versions()
        source = {"run_id": run_id, "family": family}
        for version, registered_source in versions.items():
            if registered_source == source:
                return version
        version = max(versions, default=0) + 1
        with (self._root / f"versions/{version}").publishing() as staging_dir:
            (staging_dir / "model.json").write_json(source)
        return version

    def source(self, version: int | None = None) -> dict[str, str]:
        """Return the ``run_id`` and ``family`` of a version, defaulting to the latest."""
        versions = self.versions()
        resolved_version = max(versions, default=None) if version is None else version
        if resolved_version not in versions:
            raise FileNotFoundError(
                f"{self._root} has no model version {version or 'at all'}"
            )
        return versions[resolved_version]

    def load(self, version: int | None = None) -> Model:
        return self.run_model(**self.source(version))

    def preparation(self, version: int | None = None) -> PipelineModel:
        """Load the preprocessing pipeline, including clustering, that produced a version's training features."""
        path = self.run_folder(self.source(version)["run_id"]) / "preparation"
        return load_pipeline(self._spark, str(path.require("registered preparation")))


def load_model(spark: SparkSession, path: str, version: int | None = None) -> Model:
    """Load a classifier from a registry, a saved model directory, or a table of weights or tree nodes."""
    entries = FilePath(spark, path).require("model").entries()
    if "runs" in entries or version is not None:
        return ModelRegistry(spark, path).load(version)
    if is_saved_stage(spark, path):
        return load_stage(spark, path)
    model_df = spark.read.parquet(path)
    return (ForestModel if "node_id" in model_df.columns else LogisticModel).from_table(
        model_df
    )
