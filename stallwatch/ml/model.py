"""The churn model: gradient-boosted trees, optionally fitted on oversampled rows."""

from __future__ import annotations

import hashlib
import math
import posixpath
import uuid
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from stallwatch.functions.draws import SEED
from stallwatch.functions.numbers import WIDE_INTEGER_TYPE
from stallwatch.ml.inputs import INPUT_COLUMNS, ModelInputs, assemble_input_vector
from stallwatch.ml.sampling import ClassCounts
from stallwatch.operators.features import FEATURES
from stallwatch.sources.folders import Journal
from stallwatch.workspace import checkpoint

PARTITIONS_SETTING = "spark.stallwatch.boosting.partitions"


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees. The defaults are those used for the published scores.

    Training rows are hash-partitioned by id. Subsampling happens per partition, so `partitions` affects the
    fitted model just as the seed does, and is saved with it. Allow one partition per million sellers.

    If `model_store` is set, fitted models are cached in that directory, keyed by settings and training data.
    Scoring, evaluation and explanation jobs then share models, and an interrupted run keeps its completed
    fits.
    """

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.9
    column_share: float = 0.9
    seed: int = SEED
    partitions: int = 2
    model_store: str | None = field(default=None, repr=False)

    @classmethod
    def for_session(cls, spark: SparkSession, side_by_side: int = 1) -> Boosting:
        """Return the session's default settings, reading `partitions` from `PARTITIONS_SETTING`.

        If that is unset, a cluster uses one partition per core so that all executors take part in a fit. Local
        mode has no remote executors and keeps the default, which makes scores reproducible across machines.
        Cores are split among `side_by_side` concurrent fits, since each extra task adds overhead at every tree level.
        """
        sc = spark.sparkContext
        is_local = sc.master.partition("[")[0] == "local"
        cores_per_fit = math.ceil(sc.defaultParallelism / side_by_side)
        default_partitions = (
            cls.partitions if is_local else max(cls.partitions, cores_per_fit)
        )
        return cls(
            partitions=int(spark.conf.get(PARTITIONS_SETTING, str(default_partitions)))
        )

    def estimator(self) -> GBTClassifier:
        """Build an unfitted `GBTClassifier` with these settings."""
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            lossType="logistic",
            seed=self.seed,
        )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted churn model. If trained on fewer than two classes, it has no trees and always predicts `constant`."""

    inputs: ModelInputs
    trees: GBTClassificationModel | None
    constant: float = 0.0
    settings: Boosting = Boosting()

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `churn_probability` to `rows`, which must contain the model's input columns."""
        if self.trees is None:
            return rows.withColumn("churn_probability", lit(self.constant))
        predictions = self.trees.transform(
            rows.withColumn("features", assemble_input_vector(self.inputs.width))
        )
        return predictions.select(
            *rows.columns, vector_to_array("probability")[1].alias("churn_probability")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new model version at `path`. Readers see the previous version until the write completes."""
        version = uuid.uuid4().hex
        trees_dir = f"trees-{version}" if self.trees is not None else None
        names_dir = f"input_names-{version}.parquet"
        if trees_dir:
            self.trees.write().session(spark).save(posixpath.join(path, trees_dir))
        self.inputs.names.write.parquet(posixpath.join(path, names_dir))
        Journal(spark, path).add(
            {
                "features": FEATURES,
                "input_names": names_dir,
                "width": self.inputs.width,
                "trees": trees_dir,
                "constant": self.constant,
                "settings": asdict(self.settings),
            }
        )

    @classmethod
    def is_stored(cls, spark: SparkSession, path: str) -> bool:
        """Return whether a fully written model exists at `path`."""
        return Journal(spark, path).latest() is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        """Load the latest model version from `path`."""
        metadata = Journal(spark, path).latest()
        if metadata is None:
            raise FileNotFoundError(f"No model has been stored at {path}.")
        if metadata.get("features") != list(FEATURES):
            raise ValueError(
                f"The model at {path} was trained on other features than this version builds."
            )
        inputs = ModelInputs(
            spark.read.parquet(posixpath.join(path, metadata["input_names"])),
            metadata["width"],
        )
        trees = None
        if metadata["trees"]:
            trees = (
                GBTClassificationModel.read()
                .session(spark)
                .load(posixpath.join(path, metadata["trees"]))
            )
        return cls(
            inputs, trees, metadata["constant"], Boosting(**metadata["settings"])
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (`label` and model inputs) and their class counts."""

    inputs: ModelInputs
    rows: DataFrame
    counts: ClassCounts

    @classmethod
    def lay_out(
        cls,
        train_df: DataFrame,
        inputs: ModelInputs,
        counts: ClassCounts,
        partitions: int,
    ) -> TrainingSet:
        """Build a training set by repartitioning `train_df` by id and sorting within partitions.

        Subsampling depends on row position, so partitioning and order must depend only on the data. The same
        sellers and `partitions` then give the same model, regardless of input file layout or where it is fitted.
        """
        id_cols = [
            column
            for column in ("seller_id", "synthetic_id")
            if column in train_df.columns
        ]
        partitioned_df = train_df.repartition(
            partitions, *id_cols
        ).sortWithinPartitions(*id_cols)
        return cls(inputs, partitioned_df.select("label", *INPUT_COLUMNS), counts)

    def stored(self) -> TrainingSet:
        """Return a copy with rows checkpointed for reuse. Not needed for one fit, which checkpoints its own vectors."""
        return replace(self, rows=checkpoint(self.rows))

    def fit(self, settings: Boosting) -> ChurnModel:
        """Fit the gradient-boosted trees, or load them from the model store if already cached."""
        if settings.model_store is None:
            return self._boost(settings)
        training_set = self.stored()
        spark = self.rows.sparkSession
        path = posixpath.join(settings.model_store, training_set._fingerprint(settings))
        if not ChurnModel.is_stored(spark, path):
            # A concurrent job may save the same model first; its copy is equivalent.
            with suppress(FileExistsError):
                training_set._boost(settings).save(spark, path)
        return ChurnModel.load(spark, path)

    def _boost(self, settings: Boosting) -> ChurnModel:
        if self.counts.minority == 0:
            return ChurnModel(
                self.inputs, None, float(self.counts.churned > 0), settings
            )
        vectors_df = checkpoint(
            self.rows.select(
                "label", assemble_input_vector(self.inputs.width).alias("features")
            )
        )
        return ChurnModel(
            self.inputs, settings.estimator().fit(vectors_df), settings=settings
        )

    def _fingerprint(self, settings: Boosting) -> str:
        tables = (self.rows, self.inputs.names)
        checksums = [
            df.agg(F.sum(xxhash64(*df.columns).cast(WIDE_INTEGER_TYPE))).first()[0]
            for df in tables
        ]
        return hashlib.sha256(
            repr((settings, self.counts, checksums)).encode()
        ).hexdigest()
