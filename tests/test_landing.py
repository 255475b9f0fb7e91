"""Tests for ingesting API responses from landing files. Files, error messages and the access key are synthetic."""

import json
import os
from pathlib import Path

import pytest

from marketstrata import cli
from marketstrata.models.store import SUMMARY
from marketstrata.sources.lake import RAW_PRICES
from marketstrata.sources.landing import LandingReader
from marketstrata.streaming import jobs
from tests.support import (
    PRICE_HEADER,
    assert_same_rows,
    day,
    make_table_df,
    micros,
    time,
)

ACCESS_KEY = "not-a-real-key"
PRICE_CSV = f"{PRICE_HEADER}\r\n2025-12-26 00:00:00-05:00,10,12,9,11,500,0.0,0.0\r\n"
ARTICLE = {"title": "Café opens", "url": "u", "publishedAt": "2025-12-26T10:00:00Z"}
LANDED_AT = "2025-12-29 00:30"


def write_landing_file(landing, relative_path, content, at=LANDED_AT):
    path = Path(landing.folder, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    os.utime(path, ns=(micros(at) * 1000,) * 2)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingReader(spark, str(tmp_path / "a landing"))


def test_reads_one_response_per_file(spark, landing):
    write_landing_file(landing, "price_fetches/2025-12-28/BRK.B.csv", PRICE_CSV)
    write_landing_file(landing, "price_fetches/2025-12-28/^IDX.error", "timeout")
    write_landing_file(landing, "price_fetches/2025-12-28/^IDX@2.csv", b"\xff")
    write_landing_file(landing, "price_fetches/by-hand/A.csv", PRICE_CSV)
    write_landing_file(landing, "price_fetches/2025-12-28/notes.txt", "not an answer")
    fetches_df = landing.read("price_fetches")
    assert fetches_df.dtypes == make_table_df(spark, "price_fetches", []).dtypes
    assert fetches_df.select("fetch_id").distinct().count() == 4
    single_run_df = LandingReader(
        spark, landing.folder, run_date=day("2025-12-28")
    ).read("price_fetches")
    assert_same_rows(single_run_df, fetches_df.where("ticker != 'A'"))
    assert_same_rows(
        fetches_df.drop("fetch_id"),
        [
            (day("2025-12-28"), "BRK.B", time(LANDED_AT), None, PRICE_CSV),
            (day("2025-12-28"), "^IDX", time(LANDED_AT), "timeout", None),
            (
                day("2025-12-28"),
                "^IDX",
                time(LANDED_AT),
                None,
                "\N{REPLACEMENT CHARACTER}",
            ),
            (day("2025-12-29"), "A", time(LANDED_AT), None, PRICE_CSV),
        ],
    )


def test_daily_run_bootstraps_lake_from_landing_files(landing, lake, monkeypatch):
    write_landing_file(
        landing,
        "ticker_universe.csv",
        'ticker,company\nA,"Alder, ""the"" Group"\nB,Birch\n',
    )
    write_landing_file(landing, "price_fetches/2025-12-29/A.csv", PRICE_CSV)
    write_landing_file(
        landing,
        "news_responses/2025-12-29/A.json",
        json.dumps({"status": "ok", "articles": [ARTICLE]}, indent=1),
    )
    write_landing_file(
        landing, "news_responses/2025-12-29/B.error", f"denied: {ACCESS_KEY}"
    )
    monkeypatch.setenv(cli.ACCESS_KEY_ENV_VAR, ACCESS_KEY)
    assert (
        cli.main(
            [
                "daily-run",
                "--landed-files",
                "--input",
                landing.folder,
                "--lake",
                lake.root,
            ]
        )
        == 0
    )
    assert_same_rows(
        landing.read("ticker_universe"), [("A", 'Alder, "the" Group'), ("B", "Birch")]
    )
    assert_same_rows(
        lake.read(SUMMARY).select("ticker", "close", "news_article_count"),
        [("A", 11.0, 1)],
    )
    assert_same_rows(
        lake.read("news_fetch_errors").select("ticker", "message"),
        [("B", "denied: ***REDACTED***")],
    )


def test_stream_processes_backlog_in_micro_batches_without_skipping_old_files(
    spark, landing, lake
):
    reader = LandingReader(spark, landing.folder, files_per_batch=1)
    for ticker in "AB":
        write_landing_file(reader, f"price_fetches/2025-12-29/{ticker}.csv", PRICE_CSV)
    jobs.run_available_now(jobs.ingest_prices(reader, lake))
    write_landing_file(
        reader, "price_fetches/2025-01-02/C.csv", PRICE_CSV, at="2025-01-02"
    )
    jobs.run_available_now(jobs.ingest_prices(reader, lake))
    assert len(lake.table(RAW_PRICES).current().slices) == 3
    assert_same_rows(lake.read(RAW_PRICES).select("ticker"), [("A",), ("B",), ("C",)])
