"""Column role configuration for cleaning, validation and training."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from lotworth.functions.numbers import NUMBER_PATTERN


def index_name(column: str) -> str:
    """Return the index column name for a categorical column."""
    return f"{column}_index"


@dataclass(frozen=True)
class ColumnRoles:
    """Column configuration that lets the same pipeline run on any table.

    Attributes:
        label: The numeric target column.
        numeric: Numeric features, in feature order.
        categorical: Features encoded by frequency rank and placed after the numeric features.
        unit_text: Columns that hold a number with a unit, such as ``19.5 kmpl``.
        whole_numbers: Columns cast to 32-bit integers during cleaning.
        critical: Columns that must be non-null for a row to pass cleaning.
        required: Columns validated for presence and nulls, in reporting order.
        number_pattern: Regex whose first group captures the number in a ``unit_text`` value.
    """

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    unit_text: tuple[str, ...] = ()
    whole_numbers: tuple[str, ...] = ()
    critical: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    number_pattern: str = NUMBER_PATTERN

    def __post_init__(self) -> None:
        model_columns = (self.label, *self.numeric, *self.categorical)
        if len(model_columns) == 1:
            raise ValueError("At least one numeric or categorical feature is needed")
        if len(set(model_columns)) < len(model_columns):
            raise ValueError(
                f"The label and the features must be different columns: {model_columns}"
            )
        for name in (*model_columns, *self.unit_text, *self.critical, *self.required):
            if "." in name or "`" in name:
                raise ValueError(
                    f"Rename column {name!r}: dots and backticks are not supported"
                )

    @property
    def indexes(self) -> tuple[str, ...]:
        return tuple(map(index_name, self.categorical))

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.indexes)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ColumnRoles:
        """Parse roles from a JSON object whose keys are the attribute names."""
        settings = json.loads(text).items()
        return cls(**{k: tuple(v) if isinstance(v, list) else v for k, v in settings})


# Column roles for used-car listings.
CAR_ROLES = ColumnRoles(
    label="selling_price",
    numeric=("year", "km_driven", "mileage", "engine", "max_power", "seats"),
    categorical=("fuel", "seller_type", "transmission", "owner"),
    unit_text=("mileage", "engine", "max_power"),
    whole_numbers=("year", "selling_price", "km_driven", "seats"),
    critical=("year", "selling_price", "km_driven", "mileage", "engine", "max_power"),
    required=(
        "year",
        "selling_price",
        "km_driven",
        "fuel",
        "seller_type",
        "transmission",
        "owner",
        "mileage",
        "engine",
        "max_power",
        "seats",
    ),
)
