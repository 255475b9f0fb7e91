"""Idempotently append landed responses to a lake's raw tables.

Each feed's ledger records the responses already loaded. Later loads skip those, so the landing
folder can keep growing. The ledger is published last. A load that fails before that point is
retried under the same name, which overwrites anything it had already published.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.epochs import epoch_micros, utc_time
from marketstrata.ingest import news, prices
from marketstrata.operators.joins import hint_shuffle_join, split_by_keys
from marketstrata.session import set_active_session, cached, run_concurrently
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake

BAD_LINES_TABLE = "price_lines"


@dataclass(frozen=True)
class Feed:
    """Configuration for a provider feed: its response ID column and target tables."""

    name: str
    answer_id: str
    raw_table: str
    error_table: str
    ledger: str


PRICE_FEED = Feed(
    "prices", "fetch_id", RAW_PRICES, "price_fetch_errors", "price_answers"
)
NEWS_FEED = Feed("news", "response_id", RAW_NEWS, "news_fetch_errors", "news_answers")


class EmptyLoadError(RuntimeError):
    """Raised when no rows could be loaded, which suggests a problem with the provider rather than one ticker."""


@dataclass(frozen=True)
class LoadReport:
    """Summary of one load. ``failures`` holds the rows it wrote to the feed's error table."""

    feed: Feed
    rows_written: int
    failed_requests: int
    lines_quarantined: int
    failures: DataFrame = field(compare=False, repr=False)

    def __str__(self) -> str:
        parts = [f"{self.feed.name}: {self.rows_written} rows written"]
        if self.lines_quarantined:
            parts.append(
                f"{self.lines_quarantined} lines quarantined in {BAD_LINES_TABLE}"
            )
        if self.failed_requests:
            parts.append(
                f"{self.failed_requests} failed requests kept in {self.feed.error_table}"
            )
        return ", ".join(parts)

    def lines(self) -> Iterator[str]:
        """Yield the counts, then each failed request with its reason, fetched one partition at a time."""
        yield str(self)
        if self.failed_requests:
            for failure in self.failures.orderBy(
                "ticker", "fetched_at"
            ).toLocalIterator():
                yield f"  {failure.ticker} ({failure.run_date}, {failure.kind}): {failure.message!r}"


def _filter_new_responses(lake: Lake, feed: Feed, responses: DataFrame) -> DataFrame:
    """Return responses not yet in the ledger, comparing IDs first to avoid shuffling already loaded bodies."""
    ledger = lake.table(feed.ledger)
    join_key = [feed.answer_id, "fetched_at"]
    if not ledger.exists():
        return responses
    min_fetched_at = (
        responses.agg(F.min(epoch_micros(F.col("fetched_at")))).first()[0] or 0
    )
    loaded = ledger.read().where(F.col("fetched_at") >= utc_time(F.lit(min_fetched_at)))
    candidates, _ = split_by_keys(
        responses,
        responses.select(join_key).join(
            hint_shuffle_join(loaded), join_key, "left_anti"
        ),
        join_key,
    )
    return candidates.join(hint_shuffle_join(loaded), join_key, "left_anti")


def _append(
    lake: Lake,
    feed: Feed,
    responses: DataFrame,
    new_responses: DataFrame,
    outputs: Mapping[str, DataFrame],
    allow_empty: bool,
) -> LoadReport:
    """Write ``outputs`` and the ledger rows for ``new_responses`` concurrently, then publish them in that order.

    With no new responses, nothing is written except to initialize the tables or overwrite a failed load.
    """
    # Populate the caches before the concurrent jobs start; otherwise each would parse the responses again.
    rows_written = outputs[feed.raw_table].count()
    no_new_responses = not rows_written and new_responses.isEmpty()
    if not allow_empty:
        _require_rows(feed, responses, no_new_responses, rows_written)

    tables = {
        **outputs,
        feed.ledger: new_responses.select(
            feed.answer_id, "run_date", "ticker", "fetched_at"
        ),
    }
    current_versions = {name: lake.table(name).current() for name in tables}
    load_id = f"load-{current_versions[feed.ledger].number + 1:06d}"
    if no_new_responses and all(
        version.number and load_id not in version.slices
        for version in current_versions.values()
    ):
        return LoadReport(feed, 0, 0, 0, current_versions[feed.error_table].read([]))

    write_tasks = (
        partial(current_versions[name].add, df, load_id) for name, df in tables.items()
    )
    quarantine_tables = [name for name in outputs if name != feed.raw_table]
    # An Observation could count during the writes, but leaves the session unable to serialize Spark ML models.
    results = run_concurrently(
        lake.spark, *write_tasks, *(outputs[name].count for name in quarantine_tables)
    )
    staged_versions = dict(zip(tables, results))
    counts = dict(zip(quarantine_tables, results[len(tables) :]))
    for staged_version in staged_versions.values():
        staged_version.publish()
    failures = staged_versions[feed.error_table].read([load_id])
    return LoadReport(
        feed,
        rows_written,
        counts[feed.error_table],
        counts.get(BAD_LINES_TABLE, 0),
        failures,
    )


def _require_rows(
    feed: Feed, responses: DataFrame, no_new_responses: bool, row_count: int
) -> None:
    """Raise ``EmptyLoadError`` if there are no rows, unless this is a rerun of already loaded responses."""
    if not row_count and (not no_new_responses or responses.isEmpty()):
        raise EmptyLoadError(f"No new answer holds a row for {feed.raw_table}.")


def load_prices(
    lake: Lake, fetches: DataFrame, access_key: str = "", allow_empty: bool = False
) -> LoadReport:
    """Load new price files, quarantining failed requests and invalid lines. Each file is read and parsed once.

    If no line is valid, raise ``EmptyLoadError`` and write nothing, unless ``allow_empty`` is set.
    """
    with cached(_filter_new_responses(lake, PRICE_FEED, fetches)) as new_fetches:
        line_if_invalid = F.when(F.col("reason").isNotNull(), F.col("line"))
        with cached(
            prices.parse_price_lines(new_fetches).withColumn("line", line_if_invalid)
        ) as lines:
            outputs = {
                RAW_PRICES: prices.valid_price_rows(lines),
                BAD_LINES_TABLE: prices.invalid_price_lines(lines),
                PRICE_FEED.error_table: prices.failed_price_requests(
                    new_fetches, access_key, "fetched_at"
                ),
            }
            return _append(lake, PRICE_FEED, fetches, new_fetches, outputs, allow_empty)


def load_news(
    lake: Lake, responses: DataFrame, access_key: str, allow_empty: bool = False
) -> LoadReport:
    """Load new news responses, quarantining failed requests. Each response is read and parsed once.

    If there are no articles, raise ``EmptyLoadError`` and write nothing, unless ``allow_empty`` is set.
    """
    with cached(
        news.parse_responses(_filter_new_responses(lake, NEWS_FEED, responses))
    ) as new_responses:
        outputs = {
            RAW_NEWS: news.article_rows(new_responses),
            NEWS_FEED.error_table: news.failed_news_requests(
                new_responses, access_key, "fetched_at"
            ),
        }
        return _append(lake, NEWS_FEED, responses, new_responses, outputs, allow_empty)


def load_feeds(
    inputs: InputReader, lake: Lake, access_key: str, allow_empty: bool = False
) -> list[LoadReport]:
    """Run the price and news loads concurrently."""

    def run_load(load_fn: Callable[..., LoadReport], table: str) -> LoadReport:
        # JSON parser settings are part of a cached plan, so jobs with different settings would miss the cache.
        set_active_session(lake.spark)
        return load_fn(lake, inputs.read(table), access_key, allow_empty)

    return run_concurrently(
        lake.spark,
        lambda: run_load(load_prices, "price_fetches"),
        lambda: run_load(load_news, "news_responses"),
    )
