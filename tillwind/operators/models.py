"""Train and save linear models, then load them from storage for scoring."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.operators.stack import constant_rows, union_by_name
from tillwind.sinks.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """An L2-regularised `gaussian` or `binomial` generalised linear model that predicts `label`.

    `numeric` maps feature names to SQL expressions, with nulls imputed as 0. The `categorical` columns
    are hashed into `slots` indicator features, so null and unseen values need no special handling.
    """

    family: str
    label: str
    numeric: Mapping[str, str]
    categorical: Sequence[str] = ()
    slots: int = 64
    penalty: float = 1e-3

    def train(self, examples: DataFrame, output_dir: str) -> str:
        """Fit the model, save it to a new timestamped directory under `output_dir`, and return its path."""
        # One featureless example per label acts as a weak prior that keeps the fit well defined on any data.
        prior = constant_rows(examples.sparkSession, "explode(array(0D, 1D)) AS label")
        labelled = union_by_name(
            [
                examples.withColumn("label", F.expr(f"CAST({self.label} AS DOUBLE)")),
                prior,
            ]
        )
        estimator = GeneralizedLinearRegression(
            family=self.family, regParam=self.penalty, maxIter=12, tol=1e-2
        )
        path = (
            f"{output_dir}/model/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        estimator.fit(self._with_features(labelled).select("label", "features")).save(
            path
        )
        return path

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add a `prediction` column using the model saved at `path`."""
        model = GeneralizedLinearRegressionModel.load(path)
        return model.transform(self._with_features(df)).select(
            *df.columns, "prediction"
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        numeric_exprs = [
            f"coalesce(CAST({expr} AS DOUBLE), 0D) AS _{name}"
            for name, expr in self.numeric.items()
        ]
        df = df.selectExpr("*", *numeric_exprs)
        input_cols = [f"_{name}" for name in self.numeric]
        if self.categorical:
            hasher = FeatureHasher(
                numFeatures=self.slots,
                inputCols=list(self.categorical),
                outputCol="_hashed",
            )
            df = hasher.transform(df)
            input_cols = [*input_cols, "_hashed"]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)


def report_model_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Overwrite the `quality` table under `output_dir` with the single row of held-out `metrics`, and log it."""
    table = Table(metrics.sparkSession, f"{output_dir}/quality")
    table.replace(metrics)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "held-out quality stored at %s: %s",
            table.path,
            table.read().first().asDict(),
        )
