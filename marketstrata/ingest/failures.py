"""Report tickers with failed requests, using a lake's ledgers and error tables."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.ingest.loads import NEWS_FEED, PRICE_FEED, Feed
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.sources.lake import Lake
from marketstrata.sources.tables import MissingTable

_REQUEST_KEY = ["run_date", "ticker"]


def _feed_failures(lake: Lake, feed: Feed) -> DataFrame:
    attempts = (
        lake.read(feed.ledger)
        .groupBy(*_REQUEST_KEY)
        .agg(F.count("*").alias("attempts"))
    )
    latest_failure = F.max(
        F.struct(
            "fetched_at", F.col(feed.answer_id).alias("answer_id"), "kind", "message"
        )
    )
    failures = (
        lake.read(feed.error_table)
        .groupBy(*_REQUEST_KEY)
        .agg(F.count("*").alias("failures"), latest_failure.alias("last"))
    )
    return failures.join(hint_shuffle_join(attempts), _REQUEST_KEY).select(
        F.lit(feed.name).alias("feed"),
        *_REQUEST_KEY,
        "attempts",
        "failures",
        F.expr("attempts > failures AS recovered"),
        "last.answer_id",
        F.col("last.fetched_at").alias("failed_at"),
        "last.kind",
        "last.message",
    )


def failed_requests(lake: Lake) -> DataFrame:
    """Summarize failed requests by feed, run and ticker: attempt count, recovery status and latest failure."""
    feeds = [
        feed for feed in (PRICE_FEED, NEWS_FEED) if lake.table(feed.ledger).exists()
    ]
    if not feeds:
        raise MissingTable(f"Nothing has been loaded into {lake.root}")
    return reduce(DataFrame.union, (_feed_failures(lake, feed) for feed in feeds))


def format_failure_report(failures: DataFrame) -> Iterator[str]:
    """Format ``failed_requests`` as text: the ticker count, then every row, fetched one partition at a time."""
    yield f"{failures.select('ticker').distinct().count()} tickers had a failed request"
    for row in failures.orderBy("feed", *_REQUEST_KEY).toLocalIterator():
        outcome = (
            f"{row.failures} of {row.attempts} failed" + ", recovered" * row.recovered
        )
        yield f"  {row.feed} {row.run_date} {row.ticker} ({outcome}) {row.kind}: {row.message!r}"
