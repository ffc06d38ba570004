"""Assemble feature vectors: the numeric columns in order, followed by the category indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import all_present
from lotworth.operators.vocabulary import Vocabulary
from lotworth.roles import CAR_ROLES, ColumnRoles


def drop_missing_numeric_features(
    df: DataFrame, roles: ColumnRoles = CAR_ROLES
) -> DataFrame:
    """Drop rows with a missing numeric feature."""
    return df.filter(all_present(df, roles.numeric))


def feature_array(roles: ColumnRoles = CAR_ROLES) -> Column:
    return F.array(*roles.features).cast("array<double>").alias("features")


def add_features(
    cleaned_df: DataFrame, vocabulary: Vocabulary, roles: ColumnRoles = CAR_ROLES
) -> DataFrame:
    """Add the index columns and ``features``, dropping rows with a missing numeric feature."""
    return vocabulary.index(drop_missing_numeric_features(cleaned_df, roles)).select(
        "*", feature_array(roles)
    )
