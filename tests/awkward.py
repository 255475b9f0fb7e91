"""A small market dataset with a high rate of edge cases and malformed records.

All companies, headlines, corrupted files and access keys here are synthetic test data. Values
are sampled from short lists, so ties, duplicates and key collisions are common.
"""

import json
import math
import random

from marketstrata.ingest.queries import SAMPLE_ACCESS_KEY
from tests.support import (
    PRICE_HEADER,
    make_response,
    article,
    make_bar,
    day,
    make_date_range,
    time,
)

COMPANY_QUERIES = {
    "AAA": "Alder & Sons OR Aldertek",
    "BBB-B": "Birché-Nord",
    "CCC": "Cedar",
    "FLAT": "Cedar Mills OR --",
    "HOT": "Hazel Oak Group",
    "NONE": "&",
    "ONE": "Olive",
}
# "aaa" is not a tracked ticker and must not match "AAA".
ACTIVE_TICKERS = ("AAA", "BBB-B", "CCC", "HOT", "aaa")
DAYS = make_date_range("2025-03-05", 10) + make_date_range("2025-09-01", 110)
LOAD_TIMESTAMPS = (
    "2025-03-09 02:30",
    "2025-04-01",
    "2025-06-30 23:59:59.999999",
    "2025-09-20",
    "2025-10-25 08:00:00.000001",
    "2025-10-25 08:00:30",
    "2025-11-01",
    "2025-11-02 01:30",
    "2025-12-01",
    "2025-12-24",
)
TITLES = (
    "Up",
    " Up ",
    "Down & <out>",
    'It\'s "fine"',
    "\tTab",
    "ｚ",
    "😀",
    "[Removed]",
    " [Removed] ",
    "",
    "  ",
    None,
)
SOURCES = ("Wire", " Wire", "wire", "A, B", "", " ", " Post", "ｚ", "😀", None)


def _generate_bars(rng: random.Random) -> list[tuple]:
    def generate_price(base_price: float) -> float | None:
        if rng.random() < 0.06:
            return rng.choice(
                (None, math.nan, math.inf, -math.inf, 0.0, -1.0, base_price * 10)
            )
        return round(base_price * rng.choice((0.96, 0.99, 1.0, 1.0, 1.0125, 1.05)), 4)

    rows = [
        make_bar("ONE", "2025-10-06"),
        make_bar("OLD", "1969-12-31 12:00"),
        make_bar("DEAD", volume=0),
    ]
    rows += [make_bar("FLAT", date, loaded="2025-10-25") for date in DAYS[10:55]]
    for ticker in ACTIVE_TICKERS:
        for day_index, date in enumerate(DAYS):
            for _ in range(rng.choice((0, 1, 2, 3)) if ticker != "HOT" else 12):
                ingested_at = rng.choice(LOAD_TIMESTAMPS)
                base_price = (20 + 4 * math.sin(day_index / 6)) * (
                    2 if ingested_at < "2025-11" and ticker == "HOT" else 1
                )
                prices = {
                    name: generate_price(round(base_price, 1))
                    for name in ("open", "high", "low", "close")
                }
                volume = rng.choice(
                    (
                        100,
                        100,
                        250,
                        250,
                        999,
                        1_000,
                        3_000_000_000,
                        3_000_000_000,
                        0,
                        -1,
                    )
                )
                rows.append(
                    make_bar(
                        ticker,
                        date + rng.choice(("", "", " 16:00")),
                        volume=volume,
                        loaded=ingested_at,
                        **prices,
                    )
                )
    return rows + rows[::9]


def _generate_articles(rng: random.Random) -> list[tuple]:
    def generate_published_at() -> str | None:
        if rng.random() < 0.08:
            return rng.choice(
                (None, "1970-01-01", "1969-12-31 23:59:59.999999", "2026-02-01")
            )
        return f"{rng.choice(DAYS[35:60])} {rng.choice(('00:00', '06:00', '12:00:00.000001', '14:30', '21:00'))}"

    urls = [f"https://news.example/{i}" for i in range(150)] + [
        " https://news.example/1",
        "",
        " ",
        None,
    ]
    rows = [
        article(
            rng.choice((*ACTIVE_TICKERS, "HOT", "HOT", "NEWS")),
            rng.choice(urls),
            rng.choice(TITLES),
            generate_published_at(),
            rng.choice(LOAD_TIMESTAMPS),
            rng.choice(SOURCES),
            rng.choice((None, "", " a\nb ")),
        )
        for _ in range(1_500)
    ]
    return rows + rows[::9] + [article("ONE", None)]


def _generate_price_fetches(rng: random.Random) -> list[tuple]:
    dates = [f"{date} 00:00:00-05:00" for date in DAYS[-12:]]
    dates += [
        "2025-03-09 02:30:00",
        "2025-02-30 00:00:00",
        "12/01/2025",
        "2025-12-01",
        "",
    ]
    prices = (
        "10.5",
        "11",
        "9.25",
        "10.5",
        "11",
        "9.25",
        "10.",
        ".5",
        "1e1",
        "-1",
        "",
        "NaN",
        "n/a",
        "inf",
        "1e999",
    )
    volumes = (
        "100",
        "250",
        "7.9",
        "-7.9",
        "0",
        "1e3",
        "",
        "NaN",
        "1.2M",
        "9223372036854775808",
    )

    def generate_csv_line() -> str:
        fields = [
            rng.choice(dates),
            *rng.choices(prices, k=4),
            rng.choice(volumes),
            "0.0",
            "x",
        ]
        return ",".join(fields[: rng.choice((8, 8, 8, 8, 6, 5, 0))])

    def generate_body() -> str | None:
        newline = rng.choice(("\n", "\r\n"))
        text = newline.join(
            [
                PRICE_HEADER,
                *(generate_csv_line() for _ in range(rng.choice((0, 1, 15, 15)))),
            ]
        ) + rng.choice(("", newline))
        return rng.choice(
            (text, text, text, text, None, "", PRICE_HEADER + newline * 3)
        )

    return _generate_responses(rng, generate_body)


def _generate_news_responses(rng: random.Random) -> list[tuple]:
    values_by_field = {
        "source": (
            {"name": "Wire"},
            {"id": 1, "name": " Post "},
            {"name": None},
            {"id": None},
            None,
            "Wire",
        ),
        "title": TITLES,
        "description": ("Text", None, 5),
        "url": ("https://news.example/1", "https://news.example/new", None),
        "publishedAt": (
            "2025-12-18T10:00:00Z",
            "2025-12-18T23:30:00.250-05:00",
            "2025-03-09T02:30:00",
            "2025-12-18",
            "2025-13-01T00:00:00Z",
            "yesterday",
            "",
            None,
            20251218,
        ),
        "Title": ("other", ["a"], {"b": 1}, 1.5, 7, True, "7"),
    }

    def generate_article() -> object:
        fields = {
            name: rng.choice(values)
            for name, values in values_by_field.items()
            if rng.random() < 0.8
        }
        return rng.choice((fields,) * 8 + (None, "text"))

    def generate_body() -> str | None:
        valid_body = json.dumps(
            {"status": "ok", "articles": [generate_article() for _ in range(6)]},
            indent=rng.choice((None, 1)),
        )
        error_body = json.dumps(
            {
                "status": "error",
                "message": f"{SAMPLE_ACCESS_KEY} or {SAMPLE_ACCESS_KEY}",
            }
        )
        invalid_bodies = (
            valid_body[:-9],
            valid_body + " x",
            f"[{valid_body}]",
            "<html>",
            "",
            None,
            error_body,
            "{}",
        )
        invalid_bodies += ('{"status": "OK", "articles": [{}]}',)
        return rng.choice(
            (valid_body,) * 12
            + invalid_bodies
            + ('{"status": "ok"}', '{"status": "ok", "articles": "none"}')
        )

    return _generate_responses(rng, generate_body)


def _generate_responses(rng: random.Random, generate_body) -> list[tuple]:
    errors = (None,) * 7 + (f"429 for key={SAMPLE_ACCESS_KEY}", "")
    run_dates = make_date_range("2025-12-29", 3)
    rows = [
        make_response(
            response_id,
            generate_body(),
            rng.choice(ACTIVE_TICKERS),
            rng.choice(run_dates),
            rng.choice(errors),
        )
        for response_id in range(70)
    ]
    return [*rows, make_response(70, None, "AAA", "2026-01-02", "timeout")]


def _generate_archive(rng: random.Random) -> list[tuple]:
    texts = (
        "ALDER & SONS's stock",
        "Aldertek",
        "alder",
        "sons stock",
        "Birché Nord",
        "Birche-Nord stock",
        "cedar",
        "Cedar\nmills STOCK.",
        "cedars stocks",
        "Hazel Oak",
        "hazel oak group",
        "stock",
        "stockpile",
        "",
        None,
    )
    return [
        (
            article_id,
            rng.choice(("en",) * 6 + ("EN", "de", None)),
            rng.choice(SOURCES),
            rng.choice(texts),
            rng.choice(texts),
            f"https://news.example/a{article_id % 90}",
            rng.choice(texts),
            rng.choice((None, *map(time, DAYS[:6]))),
        )
        for article_id in range(250)
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    trading_days = [date for date in DAYS if day(date).weekday() < 5]
    sentiments = ("positive", "neutral", "negative", "unsure", None)
    return {
        "raw_stock_prices": _generate_bars(rng),
        "raw_news_articles": _generate_articles(rng),
        "price_fetches": _generate_price_fetches(rng),
        "news_responses": _generate_news_responses(rng),
        "ticker_universe": list(COMPANY_QUERIES.items()),
        "article_archive": _generate_archive(rng),
        "headline_labels": [
            (
                label_id,
                f"https://news.example/{rng.randrange(170)}",
                rng.choice(sentiments),
                time(rng.choice(DAYS)),
            )
            for label_id in range(120)
        ],
        "market_calendar": [
            (day(date), time(f"{date} 14:30"), time(f"{date} 21:00"))
            for date in trading_days
        ],
    }
