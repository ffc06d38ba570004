"""Score rows using a model registry: a table with one saved car price model per row.

Models are inlined in the query plan as literals, in batches of at most ``MODELS_PER_PASS``, so
scoring needs no join or shuffle. Each batch takes one pass. Label lists that are too large to
inline are never collected; their model is scored in a separate pass that joins them instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.columns import all_present, nested_literal
from lotworth.functions.predictions import weighted_sum
from lotworth.operators.cleaning import parse_units
from lotworth.operators.features import drop_missing_numeric_features
from lotworth.operators.model import PriceModel
from lotworth.operators.vocabulary import InlineVocabulary, TableVocabulary, fits_inline
from lotworth.roles import CAR_ROLES
from lotworth.sources.storage import Output, exists
from lotworth.sources.tables import SCHEMAS, create_small_df

MODELS_PER_PASS = 64

_ORDER_COLUMNS = ("saved_at", "model_id")
_LABEL_LIST_COLUMNS = {name: f"{name}_labels" for name in CAR_ROLES.categorical}
_MODELS_LITERAL_TYPE = (
    "array<struct<model_id: bigint, intercept: double, coefficients: array<double>, "
    "indexes: array<array<int>>>>"
)


@dataclass(frozen=True)
class _RegistryEntry:
    """A registry row, with ``saved_at`` in microseconds since the Unix epoch."""

    model_id: int
    saved_at: int
    model: PriceModel

    @property
    def inline(self) -> bool:
        return isinstance(self.model.vocabulary, InlineVocabulary)

    @property
    def time(self) -> Column:
        return F.timestamp_micros(F.lit(self.saved_at))


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest registry published in ``folder``.

    A folder with a single saved ``PriceModel`` is read as a one-row registry, effective from the
    Unix epoch and with the version number as its model id.
    """
    version, path = Output(spark, folder).current()
    if not exists(spark, f"{path}/weights"):
        return spark.read.schema(SCHEMAS["price_models"]).parquet(path)
    return _to_registry_row(
        spark, _RegistryEntry(version, 0, PriceModel.load(spark, folder))
    )


def append_model(registry_df: DataFrame, model: PriceModel) -> DataFrame:
    """Append the model with the next id and a timestamp one microsecond after the latest entry.

    Neither value depends on the clock, so a rerun produces an identical row.
    """
    max_id, max_saved_at = registry_df.agg(
        F.max("model_id"), F.unix_micros(F.max("saved_at"))
    ).first()
    entry = _RegistryEntry((max_id or 0) + 1, (max_saved_at or 0) + 1, model)
    return registry_df.unionByName(_to_registry_row(registry_df.sparkSession, entry))


def label_lists(vocabulary_df: DataFrame) -> Column:
    """Aggregate vocabulary entries into a struct of the registry's label lists."""
    entry = F.struct("category_index", "category")
    label_arrays = [
        F.sort_array(F.collect_list(F.when(F.col("column_name") == name, entry)))
        .getField("category")
        .alias(column)
        for name, column in _LABEL_LIST_COLUMNS.items()
    ]
    return vocabulary_df.agg(F.struct(*label_arrays)).scalar()


def get_latest_model(registry_df: DataFrame) -> tuple[int, PriceModel]:
    """Return the id and model of the latest entry, breaking ties by highest id."""
    for entry in _fetch_models(registry_df, 1, newest_first=True):
        return entry.model_id, entry.model
    raise LookupError("The registry holds no model")


def score_as_of(df: DataFrame, registry_df: DataFrame, time_col: str) -> DataFrame:
    """Add the ``model_id`` and ``prediction`` of the latest model as of each row's timestamp.

    Both are null if the timestamp is null or predates the first model; the prediction is also null
    if a numeric feature is missing. Each batch of models reads only the rows in its time range.
    """
    batches = list(_iter_model_batches(registry_df))
    event_time = F.col(time_col)
    scored_dfs = []
    for i, entries in enumerate(batches):
        batch_df = df.filter(event_time >= entries[0].time) if i else df
        if i + 1 < len(batches):
            batch_df = batch_df.filter(
                event_time.isNull() | (event_time < batches[i + 1][0].time)
            )
        model_idx = sum(
            ((event_time >= entry.time).cast("int") for entry in entries),
            start=F.lit(-1),
        )
        scored_dfs.append(_score_rows(parse_units(batch_df), entries, model_idx))
    return reduce(DataFrame.unionByName, scored_dfs)


def score_with_every_model(cleaned_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return each complete row once per model, with ``model_id`` and ``prediction``.

    Rows are exploded within each task; aggregate them map-side before any shuffle.
    """
    complete_df = drop_missing_numeric_features(cleaned_df)
    return reduce(
        DataFrame.unionByName,
        [_score_rows(complete_df, batch) for batch in _iter_model_batches(registry_df)],
    )


def _score_rows(
    df: DataFrame, entries: list[_RegistryEntry], model_idx: Column | None = None
) -> DataFrame:
    """Score each row with every model, or only with the one at ``model_idx`` if given."""
    if entries[0].inline:
        return _score_with_literals(df, entries, model_idx)
    (entry,) = entries
    model_id = _explode_selected_models(
        F.array(F.lit(entry.model_id).cast("bigint")), model_idx
    )
    scored_df = entry.model.transform(df, keep_incomplete=True).withColumn(
        "model_id", model_id
    )
    prediction = F.when(F.isnotnull("model_id"), F.col("prediction"))
    return scored_df.select(*df.columns, "model_id", prediction.alias("prediction"))


def _explode_selected_models(model_array: Column, model_idx: Column | None) -> Column:
    return F.explode(
        model_array if model_idx is None else F.array(F.get(model_array, model_idx))
    )


def _score_with_literals(
    df: DataFrame, entries: list[_RegistryEntry], model_idx: Column | None
) -> DataFrame:
    """Score rows with inlined models, looking up each category once in a merged vocabulary.

    Each model has a lookup array that maps the merged indexes to its own.
    """
    vocabularies = [entry.model.vocabulary for entry in entries]
    merged_labels = {
        name: list(
            dict.fromkeys(
                label for vocab in vocabularies for label in vocab.labels[name]
            )
        )
        for name in CAR_ROLES.categorical
    }
    records = [
        {
            "model_id": entry.model_id,
            "intercept": entry.model.intercept,
            "coefficients": entry.model.coefficients,
            "indexes": [
                vocab.indexes_of(name, [*labels, None])
                for name, labels in merged_labels.items()
            ],
        }
        for entry, vocab in zip(entries, vocabularies)
    ]
    model = _explode_selected_models(
        nested_literal(records, _MODELS_LITERAL_TYPE), model_idx
    )
    exploded_df = InlineVocabulary(merged_labels).index(df).withColumn("_model", model)

    features = [F.col(name) for name in CAR_ROLES.numeric]
    for i, index_col in enumerate(CAR_ROLES.indexes):
        features.append(F.get(F.get("_model.indexes", i), F.col(index_col).cast("int")))
    weights = [F.get("_model.coefficients", i) for i in range(len(features))]
    raw_prediction = weighted_sum(F.col("_model.intercept"), weights, features)
    prediction = F.when(all_present(df, CAR_ROLES.numeric), raw_prediction)
    return exploded_df.select(
        *df.columns, "_model.model_id", prediction.alias("prediction")
    )


def _iter_model_batches(registry_df: DataFrame) -> Iterator[list[_RegistryEntry]]:
    """Yield all models from oldest to newest, in batches that can be scored in one pass."""
    page = _fetch_models(registry_df, MODELS_PER_PASS)
    if not page:
        raise LookupError("The registry holds no model")
    while page:
        for is_inline, entries in groupby(page, key=lambda entry: entry.inline):
            yield from [list(entries)] if is_inline else ([entry] for entry in entries)
        if len(page) < MODELS_PER_PASS:
            return
        cursor = page[-1]
        tiebreaker = (F.col("saved_at") == cursor.time) & (
            F.col("model_id") > cursor.model_id
        )
        page = _fetch_models(
            registry_df.filter((F.col("saved_at") > cursor.time) | tiebreaker),
            MODELS_PER_PASS,
        )


def _fetch_models(
    registry_df: DataFrame, limit: int, newest_first: bool = False
) -> list[_RegistryEntry]:
    """Collect up to ``limit`` registry entries, ordered by ``saved_at`` and ``model_id``."""
    labels_struct = F.struct(
        *[F.col(column).alias(name) for name, column in _LABEL_LIST_COLUMNS.items()]
    )
    sorted_df = registry_df.orderBy(*_ORDER_COLUMNS, ascending=not newest_first).select(
        "model_id",
        F.unix_micros("saved_at"),
        "intercept",
        "coefficients",
        F.when(fits_inline(F.concat(*_LABEL_LIST_COLUMNS.values())), labels_struct),
    )
    entries = []
    for model_id, saved_at, intercept, coefficients, labels in sorted_df.head(limit):
        if labels is None:
            vocabulary = _to_table_vocabulary(
                registry_df.filter(F.col("model_id") == model_id)
            )
        else:
            vocabulary = InlineVocabulary(labels.asDict())
        model = PriceModel(CAR_ROLES, vocabulary, intercept, tuple(coefficients))
        entries.append(_RegistryEntry(model_id, saved_at, model))
    return entries


def _to_registry_row(spark: SparkSession, entry: _RegistryEntry) -> DataFrame:
    model = entry.model
    if model.roles != CAR_ROLES:
        raise ValueError(
            "The registry only holds models with the roles of car listings"
        )
    weights = [(entry.model_id, model.intercept, model.coefficients)]
    return (
        create_small_df(
            spark,
            weights,
            "model_id bigint, intercept double, coefficients array<double>",
        )
        .withColumn("labels", label_lists(model.vocabulary.to_table(spark)))
        .select(
            "model_id",
            entry.time.alias("saved_at"),
            "intercept",
            "coefficients",
            "labels.*",
        )
    )


def _to_table_vocabulary(model_df: DataFrame) -> TableVocabulary:
    columns = [
        F.col(column).alias(name) for name, column in _LABEL_LIST_COLUMNS.items()
    ]
    labels_df = model_df.unpivot([], columns, "column_name", "labels")
    entry = F.posexplode("labels").alias("category_index", "category")
    vocabulary_df = labels_df.select("column_name", entry)
    return TableVocabulary(CAR_ROLES.categorical, vocabulary_df)
