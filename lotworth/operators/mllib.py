"""``pyspark.ml`` stages for feature engineering and model fitting.

Use these to get an MLlib model, its training history, or feature vectors for another estimator.
They produce the same features and fit as ``train``, but need one pass over the data per stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from lotworth.functions.columns import all_present
from lotworth.functions.linear import DEFAULT_SETTINGS, FitSettings
from lotworth.operators.vocabulary import Vocabulary, fit_vocabulary, read_vocabulary
from lotworth.roles import CAR_ROLES, ColumnRoles

# MLlib iterates on aggregated sums, so a tight tolerance adds no extra passes over the data.
_TOLERANCE = 1e-12


class CategoryIndexer(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Equivalent of ``StringIndexer(handleInvalid="keep")`` for columns of any cardinality."""

    def __init__(self, columns: Sequence[str] = ()) -> None:
        super().__init__()
        self.set(self.inputCols, list(columns))

    def _fit(self, dataset: DataFrame) -> CategoryIndexerModel:
        columns = self.getInputCols()
        return CategoryIndexerModel(columns, fit_vocabulary(dataset, columns))


class CategoryIndexerModel(Model, HasInputCols, MLReadable, MLWritable):
    """Adds ``<column>_index`` for each input column. The vocabulary is saved with the model."""

    def __init__(
        self, columns: Sequence[str] = (), vocabulary: Vocabulary | None = None
    ) -> None:
        super().__init__()
        self.set(self.inputCols, list(columns))
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vocabulary.index(dataset)

    def write(self) -> _IndexerWriter:
        return _IndexerWriter(self)

    @classmethod
    def read(cls) -> _IndexerReader:
        return _IndexerReader(cls)


class _IndexerWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary.to_table(self.sparkSession).write.parquet(
            f"{path}/data"
        )


class _IndexerReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryIndexerModel:
        model = super().load(path)
        model.vocabulary = read_vocabulary(
            self.sparkSession, f"{path}/data", model.getInputCols()
        )
        return model


def build_assembler(roles: ColumnRoles = CAR_ROLES) -> VectorAssembler:
    """Build the ``features`` assembler for indexed rows. It skips rows with missing values."""
    return VectorAssembler(
        handleInvalid="skip", inputCols=roles.features, outputCol="features"
    )


def feature_stages(roles: ColumnRoles = CAR_ROLES) -> Pipeline:
    """Build a pipeline that adds index columns and the ``features`` vector to cleaned rows."""
    return Pipeline(stages=[CategoryIndexer(roles.categorical), build_assembler(roles)])


def fit_regression(
    features_df: DataFrame,
    roles: ColumnRoles = CAR_ROLES,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> LinearRegressionModel | None:
    """Fit MLlib's elastic net on the labelled rows, or return None if there are none.

    MLlib scans the input twice, for the fit and for its summary, so materialize it first.
    """
    labelled_df = features_df.filter(
        all_present(features_df, [*roles.numeric, roles.label])
    )
    return (
        None
        if labelled_df.isEmpty()
        else build_elastic_net(roles, settings).fit(labelled_df)
    )


def build_elastic_net(
    roles: ColumnRoles = CAR_ROLES, settings: FitSettings = DEFAULT_SETTINGS
) -> LinearRegression:
    return (
        LinearRegression(labelCol=roles.label, tol=_TOLERANCE)
        .setRegParam(settings.reg_param)
        .setElasticNetParam(settings.elastic_net_param)
        .setMaxIter(settings.max_iter)
    )
