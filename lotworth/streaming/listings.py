"""Incrementally update the cleaned listings and the price model as files and changes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.linear import DEFAULT_SETTINGS, objective
from lotworth.operators.cells import CellLayout, prepare_rows
from lotworth.operators.changes import CdcTable
from lotworth.operators.cleaning import DROPPED, STAGE_COLUMN, with_stage
from lotworth.operators.registry import label_lists
from lotworth.operators.summary import Summary
from lotworth.operators.vocabulary import ENTRY_SCHEMA
from lotworth.plans.cleaning import clean_listings
from lotworth.plans.market import to_change_records
from lotworth.roles import CAR_ROLES
from lotworth.sources.csv_files import LINE_OPTIONS, LINE_SCHEMA, parse_fields
from lotworth.sources.export import EXPORT_OPTIONS, exported_file_id, unpack_export
from lotworth.sources.storage import BatchStore, Output, new_shared_path, write_tables
from lotworth.sources.tables import CAR_COLUMNS, create_small_df
from lotworth.streaming.runner import (
    append_to_table,
    file_stream,
    for_each_batch,
    publish_each_batch,
    stream_table,
)

CLEANED, QUARANTINE = "cleaned", "quarantine"

_PROGRESS_SCHEMA = (
    "cleaned_rows bigint, featured_rows bigint, intercept double, coefficients array<double>, "
    "objective double"
)


def clean_arriving_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    sep: str = ",",
    **csv_options: str,
) -> tuple[DataFrame, DataFrame]:
    """Clean the CSV files in a landing folder and return the cleaned and quarantined rows.

    Both include each row's ``source_file``, and quarantined rows keep their raw fields. They are
    two partitions of one sink, so each file is parsed once and a batch commits to both atomically.
    """
    reader = file_stream(spark, LINE_SCHEMA).options(**LINE_OPTIONS | csv_options)
    lines = reader.csv(landing_dir).withColumn(
        "source_file", F.col("_metadata.file_path")
    )
    parsed = parse_fields(lines, CAR_COLUMNS, sep).withColumn(
        "raw", F.struct(*CAR_COLUMNS)
    )
    is_dropped = F.col(STAGE_COLUMN) == DROPPED
    routed = with_stage(parsed).select(
        "source_file",
        *CAR_COLUMNS,
        F.when(is_dropped, F.col("raw")).alias("raw"),
        F.when(is_dropped, QUARANTINE).otherwise(CLEANED).alias("outcome"),
    )
    output = append_to_table(routed, output_dir, "outcome")
    return (
        output.filter(F.col("outcome") == CLEANED).select("source_file", *CAR_COLUMNS),
        output.filter(F.col("outcome") == QUARANTINE).select("source_file", "raw.*"),
    )


def stream_clean_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean exported files into a table as they arrive, quarantining dropped rows.

    New export lines are written as CSV files and then processed by ``clean_arriving_files``.
    Returns cleaned and dropped row counts per ``file_id``, with the sum of the cleaned prices as a
    control total.
    """
    folder = output_dir or new_shared_path(spark, "arriving-files")
    landing = BatchStore(spark, f"{folder}/landing")
    export_lines = stream_table(spark, data_dir, "listing_csv_lines")
    publish_each_batch(export_lines, landing, unpack_export, landing.folder)
    cleaned, quarantine = clean_arriving_files(
        spark, landing.pattern, folder, **EXPORT_OPTIONS
    )
    lines = cleaned.select(
        "source_file", F.lit(True).alias("kept"), "selling_price"
    ).unionByName(
        quarantine.select("source_file", F.lit(False).alias("kept")),
        allowMissingColumns=True,
    )
    return lines.groupBy(exported_file_id(F.col("source_file")).alias("file_id")).agg(
        F.count_if("kept").alias("cleaned_rows"),
        F.count_if(~F.col("kept")).alias("dropped_rows"),
        F.coalesce(F.sum("selling_price"), F.lit(0)).alias("price_sum"),
    )


def stream_upsert_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each micro-batch of listing changes into the cleaned listings table.

    A change that fails cleaning is treated as a delete. A late or replayed change never overwrites
    a newer one. Returns the table, with the ``change_id`` last applied to each listing, if any.
    """
    folder = output_dir or new_shared_path(spark, "cleaned-listings")
    table = CdcTable(spark, f"{folder}/table", "listing_id")
    table.create_if_absent(clean_listings(spark, data_dir))
    changes = with_stage(stream_table(spark, data_dir, "listing_changes"))
    for_each_batch(
        to_change_records(changes, also_deleted=F.col(STAGE_COLUMN) == DROPPED),
        table.merge,
        folder,
    )
    return table.read()


def stream_refit_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit on all listings seen so far after each batch, replacing ``<output_dir>/model``.

    The state holds the moments per combination of raw categories, so when a batch reorders a
    vocabulary, earlier listings contribute with their new indexes without being reread.
    Returns the latest model as one row, with its label lists and row counts.
    """
    folder = output_dir or new_shared_path(spark, "refit")
    stream = stream_table(spark, data_dir, "car_listings")
    layout = CellLayout.of(stream, CAR_ROLES)
    model_output = Output(spark, f"{folder}/model")

    def refit(cells: DataFrame) -> None:
        cells.persist()
        try:
            with model_output.publishing() as path:
                _write_model(Summary(cells, layout), path)
        finally:
            cells.unpersist()

    all_cells = layout.aggregate(prepare_rows(stream, CAR_ROLES))
    for_each_batch(all_cells, refit, folder, mode="complete")
    if not model_output.versions():
        refit(spark.createDataFrame([], all_cells.schema))
    return _read_model_summary(spark, model_output.current().path)


def _write_model(summary: Summary, path: str) -> None:
    """Write ``progress`` and the model, or just its vocabulary if no rows are featurized yet."""
    spark, moments = summary.spark, summary.moments()
    if model := summary.model(summary.fit(moments)):
        tables = model.to_tables(spark)
        objective_value = objective(model.fit, moments, DEFAULT_SETTINGS)
        fit_results = (model.intercept, model.coefficients, objective_value)
    else:
        tables = {"vocabulary": summary.vocabulary.to_table(spark)}
        fit_results = (None, None, None)
    progress = (summary.validation.total_rows, moments.count, *fit_results)
    write_tables(
        {**tables, "progress": create_small_df(spark, [progress], _PROGRESS_SCHEMA)},
        path,
    )


def _read_model_summary(spark: SparkSession, path: str) -> DataFrame:
    vocabulary = spark.read.schema(ENTRY_SCHEMA).parquet(f"{path}/vocabulary")
    progress = spark.read.schema(_PROGRESS_SCHEMA).parquet(f"{path}/progress")
    return progress.withColumn("labels", label_lists(vocabulary)).select(
        "cleaned_rows",
        "featured_rows",
        "labels.*",
        "intercept",
        "coefficients",
        "objective",
    )
