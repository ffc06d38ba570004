"""Column expression helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import quoted


def make_struct(**fields: Column) -> Column:
    """Build a struct from named columns.

    ``coalesce`` strips the metadata that ties a column to its source DataFrame. If kept in the
    struct, that metadata would make Spark report an ambiguous self-join when it is unpacked.
    """
    return F.struct(*[F.coalesce(value).alias(name) for name, value in fields.items()])


def with_struct_fields(
    docs: DataFrame, struct_col: Column, joined_df: DataFrame | None = None
) -> DataFrame:
    """Add the fields of ``struct_col`` to ``docs``, replacing columns with the same name.

    The struct is evaluated once per row, and rows where it is null are dropped. It may reference
    ``joined_df``, a join of ``docs`` whose extra columns are dropped regardless of their names.
    """
    df = docs if joined_df is None else joined_df
    fields = F.inline(F.array_compact(F.array(struct_col)))
    added_cols = df.select(fields).columns
    retained_cols = docs.drop(*added_cols).columns
    output_cols = dict.fromkeys(
        name if name in retained_cols else name.lower()
        for name in docs.columns + added_cols
    )
    return df.select(*[docs[quoted(name)] for name in retained_cols], fields).select(
        *map(quoted, output_cols)
    )


def document_key(docs: DataFrame) -> Column:
    """Build a non-null key that sorts by id, nulls first, and distinguishes texts sharing an id."""
    return make_struct(
        id=docs["doc_id"].cast("long"), text_hash=F.xxhash64(docs["text"])
    )


def null_safe_join_key(docs: DataFrame) -> Column:
    """Return the document id, falling back to a text hash so that null ids do not cause skew."""
    return F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))


def uniform(seed: int, *values: Column) -> Column:
    """Hash the seed and values to a deterministic uniform number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 12) + 0.5) / float(
        1 << 52
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indexes(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count - 1``. Unlike ``sequence``, it can be empty."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond 2 ** 53."""
    return F.call_function("div", dividend, F.lit(divisor))
