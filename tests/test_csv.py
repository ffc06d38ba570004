"""CSV reader tests. All malformed lines are synthetic."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotworth import read_inferred_csv, read_raw, read_typed_csv
from lotworth.functions.csv_fields import field_text, split_fields
from lotworth.plans import ingest, ingest_sql
from lotworth.sources.csv_files import DEFAULT_DATA_PATH, resolve_data_path
from lotworth.sources.export import export_as_csv, unpack_export
from lotworth.sources.tables import read_table, create_small_df
from lotworth.streaming import listings, listings_sql
from tests import markets
from tests.compare import assert_same_rows, to_tuples, run_sql


def write_file(path: Path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


def split(spark, lines):
    df = create_small_df(spark, [[line] for line in lines], "line string")
    fields_df = df.select(F.transform(split_fields(df.line), field_text))
    return [row[0] for row in fields_df.collect()]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(st.text('a,"" \\é', max_size=5), min_size=1, max_size=5), min_size=50
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert split(spark, buffer.getvalue().splitlines()) == expected


def test_very_long_quoted_field_is_parsed_intact(spark):
    assert split(spark, ['"' + 'a,""' * 200_000 + '",5']) == [['a,"' * 200_000, "5"]]


def test_path_precedence_is_argument_then_env_then_default(monkeypatch):
    monkeypatch.setenv("DATA_PATH", "from/environment")
    assert resolve_data_path("given") == "given"
    assert resolve_data_path("") == "from/environment"
    monkeypatch.delenv("DATA_PATH")
    assert resolve_data_path() == DEFAULT_DATA_PATH


def test_read_raw_supports_csv_with_header_and_parquet(spark, tmp_path, odd):
    path = write_file(tmp_path / "a.csv", '\ufeffb,a\r\n1,"x, ""y"""\r\n\r\n,""\r\n')
    assert read_raw(spark, path).select("a", "b").collect() == [
        ('x, "y"', "1"),
        (None, None),
    ]
    assert read_raw(spark, f"{odd}/car_listings.parquet/").count() == 1500


def test_mismatched_headers_across_files_raise(spark, tmp_path):
    write_file(tmp_path / "1.csv", "a,b\n1,2\n")
    write_file(tmp_path / "2.csv", "b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_raw(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(("line", "kept"), [("x,5.0", None), ("x", None), ("x,5,6", 5)])
def test_malformed_line_is_kept_unless_strict(spark, tmp_path, line, kept):
    path = write_file(tmp_path / "a.csv", f"a,b\n{line}\n")
    types = {"a": "string", "b": "int"}
    assert read_typed_csv(spark, path, types).collect() == [("x", kept)]
    with pytest.raises(Exception, match="Not a valid int in b: 5.0|MALFORMED"):
        read_typed_csv(spark, path, types, strict=True).collect()


def test_strict_mode_accepts_empty_fields(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", "a,b\n1,\n")
    assert read_typed_csv(
        spark, path, {"a": "int", "b": "int"}, strict=True
    ).first() == (1, None)


def test_schema_inference_does_not_introduce_nulls(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", "a,b.c,d,e,f\n1,2,3,4,\n-5,3000000000, 7.5 ,x,\n"
    )
    df = read_inferred_csv(spark, path)
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert df.collect() == [(1, 2, 3.0, "4", None), (-5, 3_000_000_000, 7.5, "x", None)]


def test_export_with_inferred_schema_matches_reference_sql(spark, market):
    types = sorted(to_tuples(run_sql(market, ingest_sql.INFER_CSV_SCHEMA)))
    casts = ", ".join(f"{name}::{dtype}" for _, name, dtype, _ in types)
    expected = run_sql(market, f"SELECT {casts} FROM {ingest_sql.EXPORTED_FIELDS}")
    assert_same_rows(ingest.read_csv_with_inferred_types(spark, market), expected)


def test_large_export_is_split_into_chunks_with_headers(spark, tmp_path, as_if_large):
    lines = [f'#{n}," x\\' if n % 7 else "" for n in range(95)]
    market = markets.write(
        tmp_path / "in", listing_csv_lines=markets.make_export_rows({4: lines})
    )
    export_df = read_table(spark, market, "listing_csv_lines")
    unpack_export(export_df, str(tmp_path / "out"), lines_per_piece=10)
    chunks = [
        p.read_text().splitlines()
        for p in sorted(tmp_path.glob("out/file_id=4/*/part-*"))
    ]
    assert [chunk[0] for chunk in chunks] == [markets.HEADER] * 10
    assert [line for chunk in chunks for line in chunk[1:]] == lines


def test_csv_export_preserves_data_lines(spark, tmp_path):
    lines = [
        '"a,b",""',
        '#x, "',
        " padded ",
        "back\\slash\\",
        "nul\0",
        "\ufeffé",
        ",",
        "a\t",
    ] * 3
    market = markets.write(
        tmp_path, listing_csv_lines=markets.make_export_rows({1: lines, 2: ["", " "]})
    )
    files = Path(export_as_csv(spark, market).removeprefix("file:")).glob("part-*")
    contents = [file.read_text(encoding="utf-8").splitlines() for file in files]
    assert {file[0] for file in contents} == {markets.HEADER}
    assert sorted(line for file in contents for line in file[1:]) == sorted(lines)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingest.read_csv_with_schema, ingest_sql.READ_CSV_WITH_SCHEMA),
        (ingest.load_clean_table_from_csv, ingest_sql.LOAD_CLEAN_TABLE_FROM_CSV),
        (listings.stream_clean_csv_files, listings_sql.STREAM_CLEAN_CSV_FILES),
    ],
    ids=["typed", "cleaned", "streamed"],
)
def test_control_characters_and_excess_commas_do_not_drop_rows(
    spark, tmp_path, job, sql
):
    names = ["a\rb", "x\u2028y\x85z\0", "null", "\\N"]
    lines = [markets.csv_line(markets.make_car(car_name=name)) for name in names]
    lines += [
        "\t",
        " \x01 ",
        "a\rb,2001",
        lines[2] + "," * 30_000,
        lines[3] + "," * 2_000_000,
    ]
    market = markets.write(
        tmp_path, listing_csv_lines=markets.make_export_rows({1: lines})
    )
    assert_same_rows(job(spark, market), run_sql(market, sql))


@pytest.mark.parametrize("name", ["plain", "quoted, too"])
def test_file_readers_keep_line_with_millions_of_commas(spark, tmp_path, name):
    line = markets.csv_line(markets.make_car(car_name=name)) + "," * 2_000_000
    (landing_dir := tmp_path / "in").mkdir()
    path = write_file(landing_dir / "a.csv", f"{markets.HEADER}\n{line}\n")
    assert read_typed_csv(spark, path).first().asDict() == markets.make_car(
        car_name=name
    )
    assert read_raw(spark, path).select("car_name", "seats").collect() == [(name, "5")]
    cleaned_df, _ = listings.clean_arriving_files(
        spark, str(landing_dir), str(tmp_path / "out")
    )
    assert cleaned_df.select("car_name", "seats").collect() == [(name, 5)]


def test_quoted_empty_and_duplicate_headers_get_unique_columns(spark, tmp_path):
    df = read_raw(spark, write_file(tmp_path / "a.csv", '"a,b",x,,X\n1,2,3,4\n'))
    assert df.first().asDict() == {"a,b": "1", "x1": "2", "_c2": "3", "X3": "4"}


def test_reader_options_are_forwarded(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", "a;b\n1,5;x\n")
    assert read_raw(spark, path, sep=";").collect() == [("1,5", "x")]


def test_file_based_export_is_read_in_place(spark, tmp_path):
    (tmp_path / "listing_csv").mkdir()
    line = markets.csv_line(markets.make_car())
    write_file(tmp_path / "listing_csv/a.csv", f"{markets.HEADER}\r\n{line}\r\n")
    df = ingest.read_csv_with_schema(spark, str(tmp_path))
    assert [Path(file).name for file in df.inputFiles()] == ["a.csv"]
    assert [row.asDict() for row in df.collect()] == [markets.make_car()]
