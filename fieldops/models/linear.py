"""Linear models with per-engineer or per-exchange random effects.

Spark ML fits the shared features. There can be millions of engineers and exchanges, too many for
a coefficient vector, so their effects are stored as tables. Each effect is estimated from the
current residuals and shrunk towards zero when data is sparse. Unseen keys have an effect of zero.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit

from fieldops.operators.joins import look_up
from fieldops.sources import files
from fieldops.sources.literals import literal_frame

# The ridge penalty, expressed as a number of pseudo-observations with no feature effects.
PRIOR_EXAMPLES = 30

_SharedModel = LogisticRegressionModel | LinearRegressionModel


@dataclass(frozen=True)
class LinearPredictor(ABC):
    """Base class for linear models with shared coefficients and per-unit effects.

    ``label`` is the target and ``row_id`` uniquely identifies an example. ``units`` are the key
    columns that get effects, and ``unit_shrinkage`` is their L2 penalty: the total Fisher
    information at which a unit's effect is shrunk by half.
    """

    row_id: str
    label: Column
    features: Sequence[Column]
    units: Sequence[str] = ()
    unit_shrinkage: float = 15.0

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model and save it under ``path``, overwriting any existing model."""
        examples = examples.withColumn("label", self.label.cast("double"))
        # Two featureless examples act as a prior, so fitting succeeds on any training set.
        prior = literal_frame(examples.sparkSession, [(0.0,), (1.0,)], "label double")
        train_df = examples.unionByName(prior, allowMissingColumns=True).select(
            "label", array_to_vector(array(*self.features)).alias("features")
        )
        model = self._estimator(
            PRIOR_EXAMPLES / max(examples.count(), PRIOR_EXAMPLES)
        ).fit(train_df)
        model.write().overwrite().save(f"{path}/shared")

        # Estimate each effect with a single Newton step from the current model.
        estimate = self._estimate(col("margin"))
        hessian = F.sum(self._evidence(estimate)) + self.unit_shrinkage
        effect = F.sum(col("label") - estimate) / hessian
        scored = self._with_margin(examples, model)
        for unit in self.units:
            effects = (
                scored.dropna(subset=unit).groupBy(unit).agg(effect.alias("effect"))
            )
            effects.write.parquet(f"{path}/{unit}", mode="overwrite")
            scored = self._add_effects(scored, path, unit, probe=examples)

    def is_stored(self, spark: SparkSession, path: str) -> bool:
        """Return whether all model artifacts have been fully written under ``path``."""
        artifacts = ("shared/data", *self.units)
        return all(
            files.is_complete(spark, f"{path}/{artifact}") for artifact in artifacts
        )

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Add a non-null ``estimate`` column using the model saved under ``path``."""
        scored = self._with_margin(examples, self._load(f"{path}/shared"))
        for unit in self.units:
            scored = self._add_effects(scored, path, unit, probe=examples)
        return scored.select(
            *examples.columns, self._estimate(col("margin")).alias("estimate")
        )

    def _with_margin(self, examples: DataFrame, model: _SharedModel) -> DataFrame:
        """Add ``margin`` as a column expression to avoid building a feature vector per row."""
        terms = zip(self.features, model.coefficients.toArray().tolist(), strict=True)
        margin = sum(
            (feature * weight for feature, weight in terms), lit(model.intercept)
        )
        return examples.withColumn("margin", margin)

    def _add_effects(
        self, scored: DataFrame, path: str, unit: str, probe: DataFrame
    ) -> DataFrame:
        reader = scored.sparkSession.read.schema(f"{unit} string, effect double")
        return (
            look_up(
                scored,
                reader.parquet(f"{path}/{unit}"),
                [unit],
                [self.row_id],
                probe=probe,
            )
            .withColumn("margin", col("margin") + coalesce("effect", lit(0.0)))
            .drop("effect")
        )

    @abstractmethod
    def _estimator(self, reg_param: float) -> Estimator:
        """Create the Spark ML estimator for the shared features."""

    @abstractmethod
    def _load(self, path: str) -> _SharedModel:
        """Load the fitted model for the shared features."""

    @abstractmethod
    def _estimate(self, margin: Column) -> Column:
        """Apply the inverse link function to convert a margin to the expected label."""

    @abstractmethod
    def _evidence(self, estimate: Column) -> Column:
        """Return one example's Fisher information (the curvature of its log-likelihood)."""


class ProbabilityPredictor(LinearPredictor):
    """Logistic regression for a binary label."""

    def _estimator(self, reg_param: float) -> Estimator:
        return LogisticRegression(regParam=reg_param, tol=1e-4)

    def _load(self, path: str) -> _SharedModel:
        return LogisticRegressionModel.load(path)

    def _estimate(self, margin: Column) -> Column:
        return 1 / (1 + exp(-margin))

    def _evidence(self, estimate: Column) -> Column:
        return estimate * (1 - estimate)


class ValuePredictor(LinearPredictor):
    """Least-squares regression for a continuous label."""

    def _estimator(self, reg_param: float) -> Estimator:
        return LinearRegression(regParam=reg_param, solver="normal")

    def _load(self, path: str) -> _SharedModel:
        return LinearRegressionModel.load(path)

    def _estimate(self, margin: Column) -> Column:
        return margin

    def _evidence(self, estimate: Column) -> Column:
        return lit(1.0)
