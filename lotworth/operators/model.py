"""A price model bundling the column roles, vocabulary and weights needed to score raw rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.columns import all_present, add_missing_columns
from lotworth.functions.linear import LinearFit
from lotworth.functions.predictions import weighted_sum
from lotworth.operators.cleaning import cast_numbers, parse_units
from lotworth.operators.vocabulary import Vocabulary, read_vocabulary
from lotworth.roles import ColumnRoles, index_name
from lotworth.sources.storage import Output, write_tables
from lotworth.sources.tables import create_small_df

_WEIGHTS_SCHEMA = "roles string, intercept double, coefficients array<double>"


def prediction_expr(fit: LinearFit | None) -> Column:
    """Build the prediction expression from the fit's feature columns; null if ``fit`` is None."""
    if fit is None:
        return F.lit(None).cast("double")
    return weighted_sum(fit.intercept, fit.coefficients, map(F.col, fit.features))


@dataclass(frozen=True)
class PriceModel:
    roles: ColumnRoles
    vocabulary: Vocabulary
    intercept: float
    coefficients: tuple[float, ...]

    @property
    def fit(self) -> LinearFit:
        return LinearFit(
            self.roles.label, self.roles.features, self.intercept, self.coefficients
        )

    def transform(self, df: DataFrame, keep_incomplete: bool = False) -> DataFrame:
        """Add the index columns and ``prediction`` to raw or cleaned rows; no label is needed.

        Rows missing a numeric feature are dropped, or get a null prediction if ``keep_incomplete``
        is set. A categorical column may be absent only if its coefficient is zero.
        """
        weights = self.fit.terms
        unused_cols = [
            name for name in self.roles.categorical if not weights[index_name(name)]
        ]
        df = add_missing_columns(df, unused_cols)
        typed_df = cast_numbers(parse_units(df, self.roles), self.roles)
        is_complete = all_present(typed_df, self.roles.numeric)
        prediction = prediction_expr(self.fit)
        if keep_incomplete:
            prediction = F.when(is_complete, prediction)
        else:
            typed_df = typed_df.filter(is_complete)
        return self.vocabulary.index(typed_df).withColumn("prediction", prediction)

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as one row per feature, plus one for the intercept."""
        return create_small_df(
            spark, self.fit.terms.items(), "term string, coefficient double"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Overwrite the model in ``folder``, replacing weights and vocabulary atomically."""
        with Output(spark, folder).publishing() as path:
            write_tables(self.to_tables(spark), path)

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Serialize the model to DataFrames, keyed by table name."""
        weights = [(self.roles.to_json(), self.intercept, self.coefficients)]
        return {
            "weights": create_small_df(spark, weights, _WEIGHTS_SCHEMA),
            "vocabulary": self.vocabulary.to_table(spark),
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PriceModel:
        """Load the latest model saved in ``folder``."""
        path = Output(spark, folder).current().path
        weights = spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/weights").first()
        roles = ColumnRoles.from_json(weights.roles)
        vocabulary = read_vocabulary(spark, f"{path}/vocabulary", roles.categorical)
        return cls(roles, vocabulary, weights.intercept, tuple(weights.coefficients))
