"""Check that jobs that write tables are idempotent and recover from interrupted runs."""

import pytest

from lotworth import Output
from lotworth.operators.changes import CdcTable
from lotworth.plans import (
    cleaning,
    features,
    ingest,
    ingest_sql,
    scoring,
    uploads,
    uploads_sql,
)
from lotworth.plans.market import to_change_records, read_listings
from lotworth.sources.tables import CAR_COLUMNS, read_table
from tests import markets
from tests.compare import assert_same_rows, to_tuples, run_sql


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_clean_table_from_csv,
        ingest.malformed_csv_lines,
        cleaning.dropped_listings,
        features.feature_vectors_train_only,
    ],
)
def test_rerun_overwrites_previous_output(spark, sample, odd, tmp_path, job):
    job(spark, sample, str(tmp_path))
    job(spark, odd, str(tmp_path))
    expected_df = job(spark, odd)
    assert_same_rows(
        Output(spark, str(tmp_path)).read().select(*expected_df.columns), expected_df
    )


@pytest.mark.parametrize("stop_at", [1, 2])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingest.merge_listing_changes, ingest_sql.MERGE_LISTING_CHANGES),
        (uploads.replace_dealer_stock, uploads_sql.REPLACE_DEALER_STOCK),
    ],
    ids=["merge", "stock"],
)
def test_job_interrupted_before_publishing_can_be_rerun(
    spark, odd, tmp_path, stop_before_publishing, job, sql, stop_at
):
    stop_before_publishing(stop_at)
    with pytest.raises(InterruptedError):
        job(spark, odd, str(tmp_path))
    for _ in range(2):
        assert_same_rows(job(spark, odd, str(tmp_path)), run_sql(odd, sql))


def test_cdc_merge_is_order_independent_across_snapshots(spark, odd, tmp_path):
    changes_df = to_change_records(read_table(spark, odd, "listing_changes"))
    table = CdcTable(spark, str(tmp_path), "listing_id", merges_per_snapshot=2)
    table.create_if_absent(read_listings(spark, odd).select("listing_id", *CAR_COLUMNS))
    for day in (3, 1, 3, 2, 0, 1, 0):
        table.merge(
            changes_df.filter(changes_df.changed_at == markets.timestamp_at(days=day))
        )
    assert Output(spark, str(tmp_path / "snapshots")).current().number == 6
    assert_same_rows(table.read(), run_sql(odd, ingest_sql.MERGE_LISTING_CHANGES))


def test_incremental_uploads_match_full_load(spark, odd, tmp_path, caplog):
    upload_rows = markets.make_edge_case_tables()["dealer_uploads"]
    for i, batch in enumerate((upload_rows[80:], upload_rows[:50], upload_rows[40:90])):
        market = markets.write(tmp_path / str(i), dealer_uploads=batch)
        stock_df = uploads.replace_dealer_stock(spark, market, str(tmp_path / "out"))
    assert_same_rows(stock_df, run_sql(odd, uploads_sql.REPLACE_DEALER_STOCK))
    assert "uploads that lack critical columns" in caplog.text


def test_new_upload_rewrites_only_affected_partition(spark, tmp_path):
    def make_upload(upload_id, dealer_id, seats):
        csv_text = (
            f"{markets.HEADER}\n{markets.csv_line(markets.make_car(seats=seats))}"
        )
        metadata = {
            "upload_id": upload_id,
            "dealer_id": dealer_id,
            "uploaded_at": markets.timestamp_at(days=upload_id),
        }
        return metadata | {"csv_text": csv_text}

    market = markets.write(
        tmp_path / "in", dealer_uploads=[make_upload(n, n, 5) for n in range(60)]
    )
    before_df = uploads.replace_dealer_stock(spark, market, str(tmp_path / "out"))
    markets.append(market, "dealer_uploads", [make_upload(60, 7, 2)])
    after_df = uploads.replace_dealer_stock(spark, market, str(tmp_path / "out"))
    assert sorted(after_df.select("dealer_id", "seats").collect()) == [
        (n, 2 if n == 7 else 5) for n in range(60)
    ]
    assert (
        len(set(after_df.inputFiles()) - set(before_df.inputFiles()))
        == 1
        < len(before_df.inputFiles())
    )


def test_quarantine_preserves_raw_values(spark, tmp_path):
    listing = markets.make_car(listing_id=1, year=None, engine="CC")
    market = markets.write(
        tmp_path / "in", car_listings=[listing, markets.make_car(listing_id=2)]
    )
    cleaning.dropped_listings(spark, market, str(tmp_path / "out"))
    (quarantined,) = (
        Output(spark, str(tmp_path / "out")).read().drop("listed_at").collect()
    )
    assert quarantined.asDict() == {
        **listing,
        "null_columns": ["year"],
        "unreadable_columns": ["engine"],
    }


def test_scoring_logs_skipped_request_count(spark, tmp_path, caplog):
    requests = [
        markets.make_car(request_id=1),
        *[markets.make_car(request_id=2, seats=None)] * 2,
    ]
    market = markets.write(tmp_path / "in", price_requests=requests)
    assert to_tuples(scoring.score_requests(spark, market).select("request_id")) == [
        (1,)
    ]
    assert "Skipped 1 requests" in caplog.text
