import json
import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

from lotworth import Output, PriceModel
from lotworth.cli import main
from lotworth.cli.jobs import JOBS
from tests import markets


@pytest.fixture
def data_path(spark, tmp_path):
    rows = [
        *markets.make_listings(80),
        markets.make_car(seats=None),
        markets.make_car(engine="CC"),
    ]
    path = tmp_path / "listings.csv"
    path.write_text("\n".join([markets.HEADER, *map(markets.csv_line, rows)]))
    return str(path)


def test_run_prints_counts_issues_and_metrics(data_path, capsys):
    assert main(["--data-path", data_path]) == 0
    stdout = capsys.readouterr().out
    assert (
        "Cleaned rows: 81 of 82\nIssues: Column 'seats' has 1 null values\n" in stdout
    )
    assert re.search(r"RMSE: \d+\.\d\d\nR-squared: 0\.9\d{3}\n", stdout)


def test_cli_creates_its_own_spark_session(data_path):
    result = subprocess.run(
        [sys.executable, "-m", "lotworth", "--data-path", data_path],
        cwd=Path(__file__).parents[1],
        env={
            **os.environ,
            "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
        },
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert "Cleaned rows: 81 of 82" in result.stdout


def test_report_runs_without_arguments(spark, capsys, monkeypatch):
    monkeypatch.delenv("DATA_PATH", raising=False)
    assert main(["report"]) == 0
    report = capsys.readouterr().out
    assert len(re.findall("^== .* ==$", report, re.MULTILINE)) == 8
    assert re.search(r"^year +OK\n(.*\n)*seats +ALERT: 1 nulls$", report, re.MULTILINE)
    assert "Cleaned rows: 87 of 90" in report

    model_path = re.search("^Model: (.*)$", report, re.MULTILINE)[1]
    assert main(["report", "--from-dir", model_path.removesuffix("/model")]) == 0
    assert capsys.readouterr().out == report


def test_output_is_independent_of_partition_size(data_path, capsys, configure):
    main(["--data-path", data_path])
    expected = capsys.readouterr().out
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    main(["--data-path", data_path])
    assert capsys.readouterr().out == expected


def test_versions_prints_readable_parquet_paths(spark, tmp_path, capsys):
    for row_count in (1, 2):
        Output(spark, str(tmp_path)).replace(spark.range(row_count))
    for row_count, options in ((2, []), (1, ["--superseded"])):
        assert main(["versions", str(tmp_path), *options]) == 0
        assert spark.read.parquet(capsys.readouterr().out.strip()).count() == row_count


def test_strict_mode_fails_on_data_quality_issues(data_path, capsys, monkeypatch):
    monkeypatch.setenv("DATA_PATH", data_path)
    assert main(["--strict"]) == 1
    assert "seats" in capsys.readouterr().err


def test_header_only_file_produces_no_model(spark, tmp_path, capsys):
    (tmp_path / "listings.csv").write_text(markets.HEADER)
    assert main(["--data-path", str(tmp_path)]) == 1
    assert "RMSE: undefined" in capsys.readouterr().out


def test_trains_and_publishes_model_with_custom_roles(spark, tmp_path):
    lines = [f"{n},{n} m2,{'AB'[n % 2]},{2.5 * n + 40}" for n in range(20, 90)]
    (tmp_path / "flats.csv").write_text("\n".join(["id,floor area,block,rent", *lines]))
    roles = {"label": "rent", "categorical": ["block"]}
    roles |= {"numeric": ["floor area"], "unit_text": ["floor area"]}
    (tmp_path / "roles.json").write_text(json.dumps(roles))
    paths = {"data-path": "flats.csv", "roles": "roles.json", "output-dir": "out"}
    args = [f"--{option}={tmp_path / name}" for option, name in paths.items()]

    assert main([*args, "--reg-param=0", "--split-key", "id"]) == 0
    terms = PriceModel.load(spark, str(tmp_path / "out/model")).fit.terms
    assert terms == pytest.approx(
        {"floor area": 2.5, "block_index": 0, "intercept": 40}, abs=1e-9
    )


def test_published_model_scores_unlabelled_cars(spark, data_path, tmp_path, capsys):
    assert (
        main(["train", "--data-path", data_path, "--output-dir", str(tmp_path / "run")])
        == 0
    )
    columns = [name for name in markets.CAR_COLUMNS if name != "selling_price"]
    cars = [
        markets.make_car(car_name="whole"),
        markets.make_car(car_name="vague", km_driven="unknown"),
    ]
    lines = [",".join(columns), *(markets.csv_line(car, columns) for car in cars)]
    (tmp_path / "new.csv").write_text("\n".join(lines))
    paths = {"model-dir": "run/model", "data-path": "new.csv", "output-dir": "priced"}

    assert (
        main(
            ["price", *(f"--{name}={tmp_path / path}" for name, path in paths.items())]
        )
        == 0
    )
    assert "Priced 1 of 2 rows" in capsys.readouterr().out
    predictions = (
        Output(spark, str(tmp_path / "priced")).read().select("car_name", "prediction")
    )
    assert dict(predictions.collect()) == {
        "whole": pytest.approx(530_000, rel=0.1),
        "vague": None,
    }


def test_train_percent_is_configurable(data_path, capsys):
    assert main(["--data-path", data_path, "--train-percent", "100"]) == 0
    assert "Training rows: 80\nTest rows: 0\n" in capsys.readouterr().out


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["job"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[::2] == list(JOBS)
    assert all(description.endswith(".") for description in lines[1::2])


def test_about_flag_prints_job_description(capsys):
    assert main(["job", "keyed_split", "--about"]) == 0
    assert "MD5" in capsys.readouterr().out


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["--data-path", str(tmp_path / "nowhere.csv")]) == 1
    assert re.fullmatch(r"lotworth: .*nowhere\.csv.*\n", capsys.readouterr().err)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_job_is_run_by_name(spark, odd, tmp_path, capsys):
    dir_args = [f"--{name}-dir={tmp_path / name}" for name in ("output", "result")]
    assert main(["job", "dropped_listings", "--data-dir", odd, *dir_args]) == 0
    quarantine, result = (
        Output(spark, str(tmp_path / n)).read() for n in ("output", "result")
    )
    assert quarantine.count() == result.count() > 0

    assert main(["job", "stage_row_counts", "--data-dir", odd]) == 0
    assert re.search(rf"1500\| +{result.count()}\|", capsys.readouterr().out)
    assert main(["job", "stage_row_counts", "--data-dir", odd, *dir_args]) == 2
