"""Jobs that run a table's initial load and then apply an incremental batch.

Each job initialises its table from the archive. To apply further batches, open the same directory
with the ``newsvane.maintenance`` class that the job uses.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from newsvane.maintenance.market import MarketFeatureHistory
from newsvane.maintenance.mood import DailySentimentStore
from newsvane.maintenance.upserts import HeadlineTable, PriceTable
from newsvane.operators.headlines import drop_untitled, first_occurrences
from newsvane.operators.prices import current_bars
from newsvane.plans.shared import Inputs
from newsvane.sources.downloads import downloads_to_panel
from newsvane.sources.feeds import parse_payloads, titled_articles
from newsvane.storage.scratch import output_dir


def upsert_headlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archive's deduplicated headlines, then upsert articles from the landed feeds.

    An existing article is updated only if the feeds contain an earlier occurrence. The ``change``
    column holds each row's change type.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{output_dir(spark, out_dir)}/headline_table"
    table = HeadlineTable(spark, path, "month", n_buckets=8)
    table.reset(first_occurrences(drop_untitled(inputs.headlines)))
    table.merge(
        first_occurrences(titled_articles(parse_payloads(inputs.read("feed_payloads"))))
    )
    return table.read_with_changes()


def upsert_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current bars, then upsert prices from the vendor downloads.

    The ``change`` column indicates whether a row was inserted, updated or left unchanged.
    """
    inputs = Inputs(spark, data_dir)
    table = PriceTable(spark, f"{output_dir(spark, out_dir)}/price_table")
    table.reset(current_bars(inputs.bars))
    table.merge(
        downloads_to_panel(
            inputs.read("price_downloads"), inputs.read("ticker_aliases")
        )
    )
    return table.read_with_changes()


def refresh_market_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cut: date = date(2024, 12, 1),
) -> DataFrame:
    """Write features for bars loaded before ``cut``, then recompute only rows later bars affect.

    The result equals ``market_features`` regardless of the cutoff date.
    """
    bars_df = Inputs(spark, data_dir).read("price_bars")
    store = MarketFeatureHistory(
        spark, f"{output_dir(spark, out_dir)}/market_feature_history"
    )
    is_before_cutoff = expr(f"loaded_at < TIMESTAMP_NTZ '{cut.isoformat()}'")
    store.apply(bars_df.filter(is_before_cutoff))
    store.apply(bars_df.filter(~is_before_cutoff))
    return store.read()


def refresh_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cut: date = date(2024, 7, 1),
) -> DataFrame:
    """Write daily sentiment for headlines landed before ``cut``, then add the rest incrementally.

    Previously scored titles are not rescored. ``n_added`` counts the later headlines per date.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{output_dir(spark, out_dir)}/daily_mood"
    store = DailySentimentStore(
        spark, path, inputs.lexicon_scorer(), inputs.tone_model()
    )
    is_before_cutoff = expr(f"landed_at < TIMESTAMP_NTZ '{cut.isoformat()}'")
    store.apply(inputs.headlines.filter(is_before_cutoff), f"before {cut}")
    store.apply(inputs.headlines.filter(~is_before_cutoff), f"from {cut}")
    return store.read(f"from {cut}")
