"""Check that streaming results are independent of arrival order, batching and restarts."""

import os
import shutil
from pathlib import Path

import pytest

from lotworth import CAR_ROLES, Output, PriceModel
from lotworth.plans.cleaning_sql import CLEAN_LISTINGS
from lotworth.plans.features_sql import CATEGORY_VOCABULARY
from lotworth.streaming import (
    listings,
    listings_sql,
    matching,
    requests,
    requests_sql,
    runner,
)
from tests import markets
from tests.brute_force import featurize_listings, fit, objective
from tests.compare import assert_same_rows, to_tuples, run_sql
from tests.markets import timestamp_at, make_car, csv_line


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
    last_commit = max(
        (output_dir / "checkpoint/commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_in_three_increments(spark, folder: Path, job, feeds):
    """Run the job on edge-case feeds in three increments, simulating a crash after the second."""
    tables = markets.make_edge_case_tables()
    input_dir = folder / "in"
    output_dir = folder / "out"
    markets.write(
        input_dir, **{name: rows for name, rows in tables.items() if name not in feeds}
    )
    for increment in range(3):
        for name in feeds:
            markets.append(input_dir, name, tables[name][increment::3])
        result_df = job(spark, str(input_dir), str(output_dir))
        if increment == 1:
            delete_last_commit(output_dir)
    return result_df


@pytest.mark.parametrize(
    ("job", "sql", "feeds"),
    [
        (requests.stream_daily_validation, requests_sql.STREAM_DAILY_VALIDATION, []),
        (requests.stream_unseen_categories, requests_sql.STREAM_UNSEEN_CATEGORIES, []),
        (requests.stream_score_requests, requests_sql.STREAM_SCORE_REQUESTS, []),
        (
            requests.stream_realized_error,
            requests_sql.STREAM_REALIZED_ERROR,
            ["closed_deals"],
        ),
        (
            listings.stream_upsert_listings,
            listings_sql.STREAM_UPSERT_LISTINGS,
            ["listing_changes"],
        ),
    ],
    ids=["validation", "unseen", "scoring", "realized", "upsert"],
)
def test_resumed_stream_matches_batch_query(spark, odd, tmp_path, job, sql, feeds):
    result_df = run_in_three_increments(
        spark, tmp_path, job, ["price_requests", *feeds]
    )
    assert_same_rows(result_df, run_sql(odd, sql))


def fit_reference_model(market):
    rows = featurize_listings(market)
    vocabulary = to_tuples(
        run_sql(market, f"{CATEGORY_VOCABULARY} ORDER BY category_index")
    )
    labels = [
        [entry[1] for entry in vocabulary if entry[0] == c]
        for c in CAR_ROLES.categorical
    ]
    model = fit(rows)
    summary = (
        (model.intercept, list(model.weights), objective(model, rows))
        if model
        else [None] * 3
    )
    return run_sql(market, CLEAN_LISTINGS).num_rows, len(rows), *labels, *summary


def test_refitted_model_matches_batch_fit(spark, market):
    result_df = listings.stream_refit_model(spark, market)
    assert_same_rows(result_df, [fit_reference_model(market)], rel=1e-7)


def test_refit_applies_current_category_indexes_to_earlier_batches(
    spark, odd, tmp_path
):
    result_df = run_in_three_increments(
        spark, tmp_path, listings.stream_refit_model, ["car_listings"]
    )
    assert_same_rows(result_df, [fit_reference_model(odd)], rel=1e-7)
    saved_model = PriceModel.load(spark, str(tmp_path / "out/model"))
    assert list(saved_model.coefficients) == result_df.first().coefficients


def test_vocabulary_is_retained_without_trainable_rows(spark, tmp_path):
    market = markets.write(
        tmp_path, car_listings=[make_car(listing_id=1, seats=None, owner=None)]
    )
    assert listings.stream_refit_model(spark, market).collect() == [
        (1, 0, ["Diesel"], ["Private"], ["Manual"], [], None, None, None)
    ]


def test_ingested_lines_are_written_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    for i in range(3):
        lines = [csv_line(make_car(seats=i))] * 2 + [
            "",
            csv_line(make_car(engine=f"c.c. {i}")),
        ]
        (landing_dir / f"{i}.csv").write_text("\n".join([markets.HEADER, *lines]))
        cleaned_df, quarantine_df = listings.clean_arriving_files(
            spark, str(landing_dir), str(output_dir)
        )
        if i == 1:
            delete_last_commit(output_dir)
    assert sorted(row.seats for row in cleaned_df.collect()) == [0, 0, 1, 1, 2, 2]
    assert sorted(
        (Path(row.source_file).name, row.engine) for row in quarantine_df.collect()
    ) == [(f"{i}.csv", f"c.c. {i}") for i in range(3)]


def test_late_arriving_file_with_old_mtime_is_ingested(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, mtime in (
        ("new.csv", timestamp_at(days=0)),
        ("old.csv", timestamp_at(days=-400)),
    ):
        (landing_dir / name).write_text(f"{markets.HEADER}\n{csv_line(make_car())}")
        os.utime(landing_dir / name, (mtime.timestamp(), mtime.timestamp()))
        cleaned_df, _ = listings.clean_arriving_files(
            spark, str(landing_dir), str(tmp_path / "out")
        )
    assert cleaned_df.count() == 2


def test_unseen_categories_use_latest_model_vocabulary(spark, tmp_path):
    market = markets.write(tmp_path / "in", price_requests=[make_car(request_id=1)])

    def collect_unseen_categories():
        unseen_df = requests.stream_unseen_categories(
            spark, market, str(tmp_path / "out")
        )
        assert (
            Output(spark, str(tmp_path / "out/table")).read().collect()
            == unseen_df.collect()
        )
        return [row.category for row in unseen_df.collect()]

    assert collect_unseen_categories() == ["Manual"]
    retrained = markets.model(
        2, timestamp_at(days=1), transmission_labels=["Manual"], fuel_labels=[]
    )
    markets.append(market, "price_models", [retrained])
    assert collect_unseen_categories() == ["Diesel"]


def test_rerun_does_not_ingest_export_twice(spark, odd, tmp_path):
    listings.stream_clean_csv_files(spark, odd, str(tmp_path))
    rerun_df = listings.stream_clean_csv_files(spark, odd, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(odd, listings_sql.STREAM_CLEAN_CSV_FILES))


def test_next_run_ingests_lines_appended_to_export(spark, odd, tmp_path):
    job = listings.stream_clean_csv_files
    feeds = ["listing_csv_lines"]
    result_df = run_in_three_increments(spark, tmp_path, job, feeds)
    assert_same_rows(result_df, run_sql(odd, listings_sql.STREAM_CLEAN_CSV_FILES))


def test_deal_match_window_is_exactly_720_hours_across_dst_change(spark, tmp_path):
    close_offsets = [(0, -1), (0, 0), (720, 0), (720, 1)]
    deals = [
        make_car(
            deal_id=n,
            request_id=1,
            closed_at=timestamp_at(days=60, hours=hours, microseconds=micros),
        )
        for n, (hours, micros) in enumerate(close_offsets)
    ]
    request = make_car(request_id=1, requested_at=timestamp_at(days=60))
    market = markets.write(tmp_path, price_requests=[request], closed_deals=deals)
    daily_df = requests.stream_realized_error(spark, market).select(
        "closed_day", "deal_count"
    )
    assert sorted(daily_df.collect()) == [
        (timestamp_at(days=60).date(), 1),
        (timestamp_at(days=90).date(), 1),
    ]


def test_pending_deal_is_stored_once_and_matched_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(matching, "PAGES_PER_COMPACTION", 4)
    market = markets.write(tmp_path / "in")
    output_dir = tmp_path / "out"
    early_deal, late_deal = (
        make_car(deal_id=n, request_id=1, closed_at=timestamp_at(days=3))
        for n in (1, 2)
    )
    unmatched_deal = make_car(deal_id=3, request_id=2, closed_at=timestamp_at(days=3))
    request, last_request = (
        make_car(request_id=n, requested_at=timestamp_at(days=2)) for n in (1, 2)
    )
    batches = [
        ("closed_deals", [early_deal, unmatched_deal], [], {1, 3}),
        ("closed_deals", [early_deal], [], set()),
        ("price_requests", [request], [1], set()),
        ("price_requests", [request], [1], set()),
        ("closed_deals", [early_deal, late_deal], [2], {3}),
        ("price_requests", [last_request], [3], set()),
    ]
    for batch_id, (table, rows, expected_counts, expected_written_ids) in enumerate(
        batches
    ):
        markets.append(market, table, rows)
        daily_df = requests.stream_realized_error(spark, market, str(output_dir))
        assert [row.deal_count for row in daily_df.collect()] == expected_counts
        pending_df = spark.read.parquet(f"{output_dir}/ledger/batch={batch_id}/waiting")
        assert {row.deal_id for row in pending_df.collect()} == expected_written_ids
        if batch_id == 4:
            # Add a corrupt file to verify that batches before a compaction are not read again.
            (output_dir / "ledger/batch=0/waiting/part-damaged.parquet").write_text(
                "no table"
            )


def test_duplicate_request_is_not_rescored_after_model_update(spark, tmp_path):
    market = markets.write(tmp_path / "in", price_requests=[make_car(request_id=1)])
    requests.stream_score_requests(spark, market, str(tmp_path / "out"))
    markets.append(market, "price_models", [markets.model(2, timestamp_at(days=1))])
    markets.append(
        market, "price_requests", [make_car(request_id=1), make_car(request_id=2)]
    )
    scored_df = requests.stream_score_requests(spark, market, str(tmp_path / "out"))
    assert sorted(scored_df.select("request_id", "model_id").collect()) == [
        (1, 1),
        (2, 2),
    ]
    assert spark.read.parquet(str(tmp_path / "out/table")).count() == 2


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (requests.stream_score_requests, requests_sql.STREAM_SCORE_REQUESTS),
        (requests.stream_realized_error, requests_sql.STREAM_REALIZED_ERROR),
        (listings.stream_clean_csv_files, listings_sql.STREAM_CLEAN_CSV_FILES),
    ],
    ids=["scoring", "realized", "files"],
)
def test_multi_batch_backlog_recovers_from_interruption_before_publishing(
    spark, odd, tmp_path, monkeypatch, stop_before_publishing, job, sql
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    stop_before_publishing(2)
    with pytest.raises(Exception, match="InterruptedError"):
        job(spark, odd, str(tmp_path))
    assert_same_rows(job(spark, odd, str(tmp_path)), run_sql(odd, sql))
    assert (tmp_path / "checkpoint/commits/2").exists()


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (listings.stream_clean_csv_files, "listing_csv_lines"),
        (listings.stream_upsert_listings, "listing_changes"),
        (listings.stream_refit_model, "car_listings"),
        (requests.stream_daily_validation, "price_requests"),
        (requests.stream_score_requests, "price_requests"),
    ],
)
def test_feed_without_files_is_treated_as_empty(spark, empty, tmp_path, job, feed):
    for table_dir in Path(empty).iterdir():
        if table_dir.stem == feed:
            (tmp_path / table_dir.name).mkdir()
        else:
            shutil.copytree(table_dir, tmp_path / table_dir.name)
    assert_same_rows(job(spark, str(tmp_path)), job(spark, empty))


def test_stream_preserves_session_config(spark, empty):
    conf_before = spark.conf.getAll
    requests.stream_score_requests(spark, empty)
    assert spark.conf.getAll == conf_before
