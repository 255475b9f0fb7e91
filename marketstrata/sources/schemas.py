"""Declared schemas of the input tables. No job relies on schema inference."""

SCHEMAS = {
    # date is exchange-local time in epoch milliseconds; ingested_at is in epoch microseconds.
    "raw_stock_prices": """
        date BIGINT, ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE,
        volume BIGINT, ingested_at BIGINT""",
    # Both timestamps are in epoch microseconds.
    "raw_news_articles": """
        ticker STRING, source STRING, title STRING, description STRING, url STRING,
        published_at BIGINT, ingested_at BIGINT""",
    "price_fetches": """
        fetch_id BIGINT, run_date DATE, ticker STRING, fetched_at TIMESTAMP_NTZ,
        error_text STRING, body STRING""",
    "news_responses": """
        response_id BIGINT, run_date DATE, ticker STRING, fetched_at TIMESTAMP_NTZ,
        error_text STRING, body STRING""",
    "ticker_universe": "ticker STRING, company STRING",
    "article_archive": """
        article_id BIGINT, lang STRING, source STRING, title STRING, description STRING,
        url STRING, content STRING, published_at TIMESTAMP_NTZ""",
    "headline_labels": "label_id BIGINT, url STRING, sentiment STRING, labeled_at TIMESTAMP_NTZ",
    "market_calendar": "session_date DATE, opens_at TIMESTAMP_NTZ, closes_at TIMESTAMP_NTZ",
}


def column_names(table: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]
