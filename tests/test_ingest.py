"""Tests for price and news ingestion. The corrupted files, error messages and access key are synthetic."""

import json
from pathlib import Path

import pytest

from marketstrata.ingest import ledger, loads, news, prices, search
from marketstrata.operators import joins
from marketstrata.sources.inputs import InputReader
from tests.support import (
    PRICE_HEADER,
    make_response,
    assert_same_rows,
    day,
    make_table_df,
    micros,
    time,
)

ACCESS_KEY = "not.a+real-key"
DATE = "2025-12-01 00:00:00-05:00"
VALID_PRICE_CSV = f"{PRICE_HEADER}\n{DATE},1,2,0.5,1.5,100,0.0,0.0\n"


def make_price_fetches_df(spark, *rows):
    return make_table_df(spark, "price_fetches", rows)


def make_news_responses_df(spark, *rows):
    return make_table_df(spark, "news_responses", rows)


def parse_csv_lines(spark, *lines):
    return prices.parse_price_lines(
        make_price_fetches_df(
            spark, make_response(1, "\r\n".join([PRICE_HEADER, *lines]))
        )
    )


def ok(*articles):
    return json.dumps({"status": "ok", "articles": articles})


def test_price_parsing_preserves_local_time_and_nulls_missing_prices(spark):
    valid_df = prices.valid_price_rows(
        parse_csv_lines(spark, "", "2025-12-01 23:30:00-05:00,1.5,,NaN,-2,100")
    )
    expected = (
        1,
        3,
        micros("2025-12-01 23:30") // 1000,
        "A",
        1.5,
        None,
        None,
        -2.0,
        100,
        micros("2025-12-29 00:30"),
    )
    assert_same_rows(valid_df, [expected])


def test_volumes_are_truncated_toward_zero_with_full_int64_precision(spark):
    volumes = {"7.9": 7, "-7.9": -7, "1.5e3": 1500, ".5": 0, "1e-999999999": 0}
    volumes |= {"9007199254740993.5": 2**53 + 1, str(2**63 - 1): 2**63 - 1}
    valid_df = prices.valid_price_rows(
        parse_csv_lines(spark, *(f"{DATE},1,1,1,1,{volume}" for volume in volumes))
    )
    assert [row.volume for row in valid_df.orderBy("line_no").collect()] == list(
        volumes.values()
    )


def test_invalid_lines_report_first_matching_rejection_reason(spark):
    expected_reasons = {
        "nonsense,n/a,1,1,1": "short_line",
        " ": "short_line",
        "2025-02-29 00:00:00,n/a,1,1,1,": "bad_date",
        "2025-12-01,1,1,1,1,1": "bad_date",
        "2025-12-01T00:00:00,1,1,1,1,1": "bad_date",
        **{
            f"{DATE},1,1,1,{price},": "bad_price"
            for price in ("n/a", "nan", "Infinity", "1e999", "1.5d", "0x1p3", " ")
        },
        **{
            f"{DATE},1,1,1,1,{volume}": "bad_volume"
            for volume in ("", "NaN", "1.2M", "1e19", "1e999", str(2**63))
        },
    }
    parsed_df = parse_csv_lines(spark, *expected_reasons)
    assert (
        dict(prices.invalid_price_lines(parsed_df).select("line", "reason").collect())
        == expected_reasons
    )
    assert prices.valid_price_rows(parsed_df).isEmpty()


def test_missing_fields_get_defaults_and_null_fields_stay_null(spark):
    body = ok(
        {},
        {
            "source": {"name": None},
            "title": None,
            "description": None,
            "url": None,
            "publishedAt": None,
        },
        "not an article",
        {
            "source": None,
            "title": " [Removed] ",
            "author": [1, {}],
            "publishedAt": "2025-12-01T10:00:00+01:00",
        },
    )
    articles_df = news.article_rows(
        news.parse_responses(make_news_responses_df(spark, make_response(1, body)))
    )
    assert_same_rows(
        articles_df.drop("response_id", "ticker", "ingested_at"),
        [
            (1, "Unknown", "", "", "", None),
            (2, None, None, None, None, None),
            (4, "Unknown", " [Removed] ", "", "", micros("2025-12-01 09:00")),
        ],
    )


def test_failed_responses_are_classified_and_redacted(spark):
    responses_df = make_news_responses_df(
        spark,
        make_response(1, ok({}), error=f"{ACCESS_KEY}?key={ACCESS_KEY}"),
        make_response(2, ok({})[:-1]),
        make_response(3, ok({}) + "]"),
        make_response(4, "{'status': 'ok'}"),
        make_response(
            5,
            json.dumps(
                {"status": "error", "message": f"bad {ACCESS_KEY}", "articles": [{}]}
            ),
        ),
        make_response(6, '{"message": null}'),
        make_response(7, '{"status": "ok"}'),
    )
    parsed_df = news.parse_responses(responses_df)
    assert news.article_rows(parsed_df).isEmpty()
    assert_same_rows(
        news.failed_news_requests(parsed_df, ACCESS_KEY).select(
            "response_id", "kind", "message"
        ),
        [
            (1, "request", "***REDACTED***?key=***REDACTED***"),
            *((response_id, "malformed", "unknown") for response_id in (2, 3, 4)),
            (5, "status", "bad ***REDACTED***"),
            (6, "status", "unknown"),
        ],
    )


def test_json_parsing_accepts_duplicate_keys_and_rejects_trailing_text_in_any_session(
    plain_session,
):
    duplicate_keys_body = '{"status":"ok","articles":[{"title":"a","author":"x","author":"y"},{"title":"b","title":"c"}]}'
    bodies = [
        duplicate_keys_body,
        *(
            ok({}) + suffix
            for suffix in (",1] junk", ",null]", ',{"status":"0"}]', " {}")
        ),
        "",
        "[]",
    ]
    parsed_df = news.parse_responses(
        make_news_responses_df(
            plain_session,
            *(
                make_response(response_id, body)
                for response_id, body in enumerate(bodies)
            ),
        )
    )
    assert_same_rows(
        news.article_rows(parsed_df).select("response_id", "title"),
        [(0, "a"), (0, "c")],
    )
    assert_same_rows(
        news.failed_news_requests(parsed_df, ACCESS_KEY).select("kind"),
        [("malformed",)] * 6,
    )


def test_access_key_does_not_leak_into_plans_reports_or_tables(spark, lake, capsys):
    denied_response = make_response(2, None, "B", error=f"denied {ACCESS_KEY}")
    responses_df = make_news_responses_df(
        spark, make_response(1, ok({})), denied_response
    )
    news.failed_news_requests(news.parse_responses(responses_df), ACCESS_KEY).explain(
        extended=True
    )
    assert list(loads.load_news(lake, responses_df, ACCESS_KEY).lines()) == [
        "news: 1 rows written, 1 failed requests kept in news_fetch_errors",
        "  B (2025-12-29, request): 'denied ***REDACTED***'",
    ]
    loads.load_prices(
        lake,
        make_price_fetches_df(spark, denied_response),
        ACCESS_KEY,
        allow_empty=True,
    )
    stored_messages = [
        lake.read(table).first().message
        for table in ("news_fetch_errors", "price_fetch_errors")
    ]
    assert ACCESS_KEY not in capsys.readouterr().out + str(stored_messages)


def test_price_load_continues_after_failures_and_is_idempotent(spark, lake):
    responses = [
        make_response(1, VALID_PRICE_CSV + "cut"),
        make_response(2, None, "B", error="timeout"),
        make_response(3, PRICE_HEADER, "C"),
    ]
    assert list(
        loads.load_prices(lake, make_price_fetches_df(spark, *responses)).lines()
    ) == [
        "prices: 1 rows written, 1 lines quarantined in price_lines, 2 failed requests kept in price_fetch_errors",
        "  B (2025-12-29, request): 'timeout'",
        "  C (2025-12-29, empty): 'No data returned'",
    ]
    assert list(
        loads.load_prices(
            lake, make_price_fetches_df(spark, *reversed(responses))
        ).lines()
    ) == ["prices: 0 rows written"]
    assert lake.read("raw_stock_prices").count() == 1
    loads.load_prices(
        lake, make_price_fetches_df(spark, make_response(4, VALID_PRICE_CSV))
    )
    assert (
        lake.read("raw_stock_prices").count(),
        lake.read("price_lines").count(),
    ) == (2, 1)


def test_growing_landing_folder_is_loaded_exactly_once_despite_crash(
    spark, lake, crash_before_publishing
):
    responses = [
        make_response(fetch_id, VALID_PRICE_CSV, run=f"2025-12-2{fetch_id}")
        for fetch_id in range(3)
    ]
    loads.load_prices(lake, make_price_fetches_df(spark, *responses[:1]))
    with crash_before_publishing("price_answers"):
        loads.load_prices(lake, make_price_fetches_df(spark, *responses[:2]))
    assert (
        loads.load_prices(lake, make_price_fetches_df(spark, *responses)).rows_written
        == 2
    )
    assert_same_rows(
        lake.read("raw_stock_prices").select("fetch_id"), [(0,), (1,), (2,)]
    )


def test_concurrent_loads_write_from_cached_parsed_responses(
    spark, lake, awkward_folder, writes
):
    loads.load_feeds(InputReader(spark, awkward_folder), lake, ACCESS_KEY)
    assert (
        len(writes) == 7
        and [name for name, plan in writes.items() if "InMemoryRelation" not in plan]
        == []
    )


def test_load_without_new_responses_writes_only_to_replace_crashed_load(
    spark, lake, writes, crash_before_publishing
):
    responses = [make_response(fetch_id, VALID_PRICE_CSV) for fetch_id in range(2)]
    loads.load_prices(lake, make_price_fetches_df(spark, responses[0]))
    with crash_before_publishing("price_answers"):
        loads.load_prices(lake, make_price_fetches_df(spark, *responses))
    loads.load_prices(lake, make_price_fetches_df(spark, responses[0]))
    assert_same_rows(lake.read("raw_stock_prices").select("fetch_id"), [(0,)])
    writes.clear()
    assert loads.load_prices(
        lake, make_price_fetches_df(spark, responses[0])
    ).failures.isEmpty()
    assert not writes


def test_empty_load_raises_and_writes_nothing(spark, lake):
    with pytest.raises(loads.EmptyLoadError):
        loads.load_prices(
            lake,
            make_price_fetches_df(
                spark,
                make_response(1, f"{PRICE_HEADER}\ncut"),
                make_response(2, VALID_PRICE_CSV, error="late"),
            ),
        )
    with pytest.raises(loads.EmptyLoadError):
        loads.load_news(
            lake, make_news_responses_df(spark, make_response(1, ok())), ACCESS_KEY
        )
    assert not Path(lake.root).exists()


def test_retry_clears_failure_and_untracked_tickers_do_not_prevent_run_failure(spark):
    fetches_df = make_price_fetches_df(
        spark,
        make_response(1, None, "A", error="timeout"),
        make_response(2, VALID_PRICE_CSV, "A"),
        make_response(3, PRICE_HEADER + "\r\n\r\n", "A", run="2025-12-30"),
        make_response(4, VALID_PRICE_CSV, "untracked", run="2025-12-30"),
    )
    failed_df = ledger.failed_tickers(
        fetches_df,
        make_news_responses_df(spark),
        make_table_df(spark, "ticker_universe", [("A", "a"), ("B", "b")]),
    )
    assert_same_rows(
        failed_df.drop("feed"),
        [
            (day("2025-12-29"), "B", 0, "not_requested", False),
            (day("2025-12-30"), "A", 1, "failed", True),
            (day("2025-12-30"), "B", 0, "not_requested", True),
        ],
    )


@pytest.mark.parametrize("max_broadcast", [joins.MAX_BROADCAST_BYTES, 0])
def test_search_matches_whole_words_within_one_field_of_any_length(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    texts = [
        ("ALDER & Sons's stock", None),
        ("Stock", "filler " * 50_000 + "aldertek"),
        ("Alder & Sons stocks", "stockpile"),
        ("stock of Alder", "Sons"),
        ("Alder and Sons stock", "Áldertek"),
    ]
    archive_rows = [
        (article_id, "en", "s", title, None, "u", content, time("2025-01-01"))
        for article_id, (title, content) in enumerate(texts)
    ]
    companies = [
        ("A", "Alder & Sons OR Aldertek OR &"),
        ("B", "Alder Sons S Stock Fund"),
    ]
    universe_df = make_table_df(spark, "ticker_universe", companies)
    matches_df = search.search_archive(
        make_table_df(spark, "article_archive", archive_rows), universe_df
    )
    assert_same_rows(
        matches_df.select("ticker", "position", "article_id"),
        [("A", 1, 0), ("A", 2, 1)],
    )
