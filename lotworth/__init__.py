"""Clean used-car listings and train, apply and monitor price models on Spark."""

from lotworth.functions.linear import FitSettings
from lotworth.operators.cleaning import clean
from lotworth.operators.evaluation import evaluate, residuals
from lotworth.operators.mllib import feature_stages, fit_regression
from lotworth.operators.model import PriceModel
from lotworth.operators.profiling import profile
from lotworth.operators.reports import publish_run
from lotworth.operators.splits import key_bucket, keyed_side, random_side
from lotworth.operators.summary import summarize
from lotworth.operators.training import TrainingRun, train
from lotworth.operators.validation import DataQualityError, validate
from lotworth.roles import CAR_ROLES, ColumnRoles
from lotworth.session import get_session
from lotworth.sources.csv_files import read_inferred_csv, read_raw, read_typed_csv
from lotworth.sources.storage import Output

__all__ = [
    "CAR_ROLES",
    "ColumnRoles",
    "DataQualityError",
    "FitSettings",
    "Output",
    "PriceModel",
    "TrainingRun",
    "clean",
    "evaluate",
    "feature_stages",
    "fit_regression",
    "get_session",
    "key_bucket",
    "keyed_side",
    "profile",
    "publish_run",
    "random_side",
    "read_inferred_csv",
    "read_raw",
    "read_typed_csv",
    "residuals",
    "summarize",
    "train",
    "validate",
]
