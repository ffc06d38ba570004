"""Check that studies and reports work on any schema described by ColumnRoles."""

import pytest

from lotworth import ColumnRoles, keyed_side, summarize
from lotworth.functions.linear import NO_PENALTY
from lotworth.operators import accounting, fit_tables, studies
from lotworth.operators.splits import key_bucket

APARTMENT_ROLES = ColumnRoles(
    label="rent",
    numeric=("floor", "floor area"),
    categorical=("district",),
    unit_text=("floor area",),
    critical=("floor area",),
    required=("floor area", "floor"),
)


@pytest.fixture
def flats(spark):
    """Apartments with rent exactly linear in area and district. One area in 50 is unparseable."""
    return spark.range(500).selectExpr(
        "id",
        "timestamp_seconds(id * 20000) AS let_at",
        "if(id % 50 = 0, 'large', concat(20 + id % 90, ' m2')) AS `floor area`",
        "nullif(id, 1) % 7 AS floor",
        "if(id % 3 = 0, 'centre', 'outskirts') AS district",
        "10 * (20 + id % 90) + if(id % 3 = 0, 100, 0) AS rent",
    )


def test_stage_row_counts_and_null_counts(flats):
    counts = accounting.count_rows_by_stage(
        flats, keyed_side("id"), APARTMENT_ROLES
    ).first()
    assert counts[:5] == (500, 10, 490, 1, 489)
    assert accounting.compare_null_counts(flats, APARTMENT_ROLES).collect() == [
        ("floor area", 500, 0, 490, 0, True),
        ("floor", 500, 1, 490, 1, False),
    ]


def test_least_squares_recovers_true_coefficients(flats):
    coefs_df = fit_tables.least_squares_table(summarize(flats, APARTMENT_ROLES)).select(
        "term", "coefficient"
    )
    expected = {"floor": 0, "floor area": 10, "district_index": 100, "intercept": 0}
    assert dict(coefs_df.collect()) == pytest.approx(expected, abs=1e-8)


def test_irrelevant_feature_is_selected_last_and_does_not_affect_rmse(flats):
    steps = studies.select_features_forward(
        flats, key_bucket("id"), APARTMENT_ROLES
    ).collect()
    assert [step.feature for step in steps] == ["floor area", "district_index", "floor"]
    ablation_df = studies.errors_without_each_feature(
        flats, key_bucket("id"), APARTMENT_ROLES, NO_PENALTY
    )
    assert {row.left_out for row in ablation_df.collect() if row.test_rmse < 1e-6} == {
        "floor",
        "none",
    }


def test_noiseless_data_needs_no_regularization_and_has_zero_holdout_error(flats):
    bucket = key_bucket("id")
    assert studies.tune(flats, bucket, [5, 0], [1, 0], APARTMENT_ROLES).filter(
        "chosen"
    ).first()[:2] == (0, 0)
    folds = studies.cross_validate(
        flats, bucket, 4, APARTMENT_ROLES, NO_PENALTY
    ).collect()
    months = studies.backtest(flats, "let_at", 0, APARTMENT_ROLES, NO_PENALTY).collect()
    assert [row.rmse for row in folds + months] == pytest.approx([0] * 7, abs=1e-6)


def test_training_subsets_never_overlap_test_set(flats):
    bucket = key_bucket("id")
    small_df, full_df = (
        studies.errors_by_training_share(flats, bucket, [p], APARTMENT_ROLES)
        for p in (10, 80)
    )
    assert (
        small_df.first().test_rows
        == full_df.first().test_rows
        == 489 - full_df.first().train_rows
    )
    with pytest.raises(ValueError, match="test rows"):
        studies.errors_by_training_share(flats, bucket, [90], APARTMENT_ROLES)
