"""Feature jobs: index categorical columns, build feature vectors and split the listings."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.operators.cleaning import clean
from lotworth.operators.features import add_features, drop_missing_numeric_features
from lotworth.operators.fit_tables import covariance_table
from lotworth.operators.mllib import feature_stages
from lotworth.operators.profiling import preview
from lotworth.operators.splits import TRAIN, assign_train_test, with_deterministic_split
from lotworth.operators.vocabulary import (
    TableVocabulary,
    count_categories,
    fit_vocabulary,
    assign_category_indexes,
)
from lotworth.plans.market import (
    read_cleaned_listings,
    listing_bucket,
    listing_split_label,
    deduplicate_requests,
    read_requests,
    summarize_listings,
)
from lotworth.roles import CAR_ROLES
from lotworth.sources.export import read_export
from lotworth.sources.storage import Output, new_shared_path, stored


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories in the cleaned listings and index them by frequency.

    Returns one row per column and non-null category. ``category_index`` starts at 0, with ties
    broken by code point order. Values that differ in case, whitespace or Unicode normalization form
    are distinct categories.
    """
    counts = count_categories(
        read_cleaned_listings(spark, data_dir), CAR_ROLES.categorical
    )
    indexed_df = assign_category_indexes(counts)
    return indexed_df.withColumn("category_index", F.col("category_index").cast("int"))


def index_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each request's categories using the vocabulary fitted on the listings.

    Null and unseen categories map to one extra index. Returns one row per deduplicated request,
    including requests with missing values.
    """
    vocabulary = fit_vocabulary(
        read_cleaned_listings(spark, data_dir), CAR_ROLES.categorical
    )
    return deduplicate_requests(
        vocabulary.index(read_requests(spark, data_dir)), *CAR_ROLES.indexes
    )


def index_car_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned listing's car name as its frequency rank.

    The vocabulary stays in a table rather than on the driver, and both high cardinality and skew
    are supported. A null name maps to the index after the last known name.
    """
    cleaned_df = read_cleaned_listings(spark, data_dir).select("listing_id", "car_name")
    vocabulary_df = stored(
        assign_category_indexes(count_categories(cleaned_df, ["car_name"]))
    )
    indexed_df = TableVocabulary(("car_name",), vocabulary_df).index(
        cleaned_df, key="listing_id"
    )
    return indexed_df.select("listing_id", F.col("car_name_index").cast("bigint"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and price of each listing that has all numeric features.

    ``features`` holds year, kilometres, mileage, engine, power and seats, followed by the indexes
    of fuel, seller type, transmission and owner, all unscaled. The vocabularies are fitted on all
    cleaned listings, including those dropped here for missing features.
    """
    cleaned_df = read_cleaned_listings(spark, data_dir)
    features_df = add_features(
        cleaned_df, fit_vocabulary(cleaned_df, CAR_ROLES.categorical)
    )
    return features_df.select(
        "listing_id", *CAR_ROLES.indexes, "features", CAR_ROLES.label
    )


def preview_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five listings as transformed by the ``pyspark.ml`` feature stages."""
    cleaned_df = read_cleaned_listings(spark, data_dir)
    preview_df = preview(
        drop_missing_numeric_features(cleaned_df), ["listing_id"], size=5
    )
    features_df = feature_stages().fit(cleaned_df).transform(preview_df)
    features = vector_to_array(F.col("features")).alias("features")
    return features_df.select("listing_id", features, CAR_ROLES.label)


def feature_vectors_train_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training and test sets, using a vocabulary fitted on training rows only.

    Overwrites the output, partitioned by ``side``, and returns the written data. No test listing
    leaks into another listing's ``features``.
    """
    cleaned_df = read_cleaned_listings(spark, data_dir).withColumn(
        "side", listing_split_label()
    )
    vocabulary = fit_vocabulary(
        cleaned_df.filter(F.col("side") == TRAIN), CAR_ROLES.categorical
    )
    columns = ("listing_id", "side", "features", CAR_ROLES.label)
    output = Output(spark, output_dir or new_shared_path(spark, "feature-sets"))
    return output.replace(
        add_features(cleaned_df, vocabulary).select(*columns), "side"
    ).select(*columns)


def feature_covariances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means, pairwise covariances and correlations of the features and the price.

    Returns one row per pair, including each variable paired with itself. These are the sufficient
    statistics for a linear fit, and they reveal collinear features. Correlation is null for a
    constant variable.
    """
    return covariance_table(summarize_listings(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a reproducible 80/20 random split to the cleaned export, which has no primary key.

    Returns every cleaned row with its split label in ``side``. Rows are assigned by file and line
    number, so duplicates are assigned independently.
    """
    return with_deterministic_split(clean(read_export(spark, data_dir, keyed=True)))


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each featurized listing a hash bucket and split label based only on its id.

    ``bucket`` (0 to 99) is derived from the MD5 of the id and the seed, and buckets below 80 form
    the training set. Assignments are therefore stable when the table grows or its layout changes.
    """
    complete_df = drop_missing_numeric_features(read_cleaned_listings(spark, data_dir))
    buckets = complete_df.select("listing_id", listing_bucket().alias("bucket"))
    return buckets.withColumn("side", assign_train_test(F.col("bucket")))
