"""Training, persistence and scoring of Spark ML linear models."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.operators.frames import create_local_df, union_by_name
from funnelmill.storage.releases import Releases

# Feature hashing keeps the model size fixed regardless of the number of reps or industries, and
# null or unseen values have no effect.
_NUM_FEATURES = 2**15

_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class ModelSpec:
    """A model's input features and training settings.

    Attributes:
        features: The feature columns. String and boolean columns are categorical; the rest are
            numeric and should be roughly unit scale.
        is_classifier: Whether `label` is 0 or 1 and the score is a probability. Otherwise both are
            continuous.
        shrinkage: The ridge (L2) penalty on the summed loss. It is constant, so it shrinks the
            coefficients of rare categories and has less effect as the training set grows.
        has_tokens: Whether `features` is instead one string array column, encoded as token counts.
    """

    features: tuple[str, ...]
    is_classifier: bool
    shrinkage: float = 12.0
    has_tokens: bool = False

    def hasher(self) -> Transformer:
        """Return the transformer that hashes the features into a vector."""
        if self.has_tokens:
            return HashingTF(
                inputCol=self.features[0],
                outputCol="features",
                numFeatures=_NUM_FEATURES,
            )
        return FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=_NUM_FEATURES,
        )


class StoredModel:
    """A model persisted at `path`. Retraining replaces it atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._releases = Releases(spark, path)

    def train(
        self, examples: DataFrame, spec: ModelSpec, metadata: dict | None = None
    ) -> None:
        """Fit a model that predicts `label` and save it with the `metadata` needed for scoring."""
        # Two low-weight synthetic examples keep the fit defined for single-class or empty input.
        prior = create_local_df(
            self._spark, [(0.0, 0.01), (1.0, 0.01)], "label double, weight double"
        )
        if spec.has_tokens:
            prior = prior.withColumn(spec.features[0], F.array())
        labelled = examples.select(*spec.features, "label", F.lit(1.0).alias("weight"))
        hasher = spec.hasher()
        estimator = (LogisticRegression if spec.is_classifier else LinearRegression)(
            weightCol="weight",
            regParam=spec.shrinkage / max(examples.count(), 1),
            standardization=False,
            tol=1e-5,
        )
        model = estimator.fit(
            hasher.transform(union_by_name([labelled, prior.coalesce(1)]))
        )
        release = self._releases.draft(
            {"is_classifier": spec.is_classifier, **(metadata or {})}
        )
        PipelineModel([hasher, model]).save(release.path)
        self._releases.publish(release)

    def notes(self) -> dict:
        """Return the metadata saved at training time for use in scoring."""
        return self._releases.live().label

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's `score` column to `df`. Probabilities are strictly between 0 and 1."""
        release = self._releases.live()
        score = F.col("prediction")
        if release.label["is_classifier"]:
            lower_clipped = F.greatest(
                vector_to_array("probability")[1], F.lit(_MIN_PROBABILITY)
            )
            score = F.least(lower_clipped, F.lit(1 - _MIN_PROBABILITY))
        scored = PipelineModel.load(release.path).transform(df)
        return scored.select(*df.columns, score.alias("score"))
