"""Incremental updates match a full recompute regardless of how the input is batched."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from newsvane.maintenance.bars import StoredCalendar
from newsvane.maintenance.market import LatestMarketFeatures, MarketFeatureHistory
from newsvane.maintenance.mood import DailySentimentStore
from newsvane.maintenance.signals import LiveAccuracy, SignalHistory
from newsvane.maintenance.upserts import HeadlineTable, PriceTable
from newsvane.operators.signals import SIGNAL_SCHEMA
from newsvane.plans.shared import Inputs
from newsvane.schemas import PANEL_SCHEMA, SCHEMAS
from newsvane.storage.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    with_read_counter,
    day,
    sql_result,
    table,
    collect_tuples,
)


def bars(spark, *rows):
    """Build price bars from (bar_id, day offset, symbol, price); a higher ID is a later load."""
    schema = "bar_id long, date date, symbol string, adj_close double, loaded_at timestamp_ntz"
    return table(
        spark, schema, [(n, day(d), s, p, datetime(2025, 1, 1)) for n, d, s, p in rows]
    )


def test_headline_upsert_keeps_earliest_record_and_is_idempotent(spark, tmp_path):
    target = HeadlineTable(spark, str(tmp_path))
    initial = [
        ("GNews", "a", None, day(40)),
        ("GNews", "b", "u", None),
        ("GNews", "c", "u", day(0)),
    ]
    updates = [("Mediastack", "a", None, day(3)), ("GNews", "b", "u", day(90))]
    incoming_df = table(
        spark, target.schema, [*updates, ("Mediastack", "c", "u", day(0))]
    )
    target.reset(table(spark, target.schema, initial))
    for change in ("updated", "kept"):
        target.merge(incoming_df)
        expected = [*((*row, change) for row in updates), (*initial[2], "kept")]
        assert_same_rows(target.read_with_changes(), expected)


def test_merge_reads_only_affected_date_partitions(spark, tmp_path):
    target = HeadlineTable(spark, str(tmp_path))
    target.reset(
        table(spark, target.schema, [("GNews", str(n), "u", day(n)) for n in range(3)])
    )
    # Corrupt an unrelated partition so the merge fails if it reads it.
    for file in tmp_path.glob(f"version=1/period={day(0)}/*.parquet"):
        file.write_bytes(b"unreadable")
    target.merge(table(spark, target.schema, [("NewsAPI", "2", "u", day(2))]))
    assert [path.name for path in tmp_path.glob("version=2/period=*")] == [
        f"period={day(2)}"
    ]
    assert len(list(tmp_path.glob("articles/version=2/period=*"))) == 1


def test_price_upsert_overwrites_all_values_but_skips_all_null_rows(spark, tmp_path):
    def make_rows(*closes):
        return [
            (day(n), "A", *pair, None, None, None, None)
            for n, pair in enumerate(closes)
        ]

    target = PriceTable(spark, str(tmp_path))
    target.reset(table(spark, PANEL_SCHEMA, make_rows((1.0, 1.0), (2.0, 2.0))))
    for changes in (["updated", "kept", "inserted"], ["kept"] * 3):
        target.merge(
            table(spark, PANEL_SCHEMA, make_rows((None, 1.0), (None, None), (3.0, 3.0)))
        )
        expected = zip(
            make_rows((None, 1.0), (2.0, 2.0), (3.0, 3.0)), changes, strict=True
        )
        assert_same_rows(
            target.read_with_changes(), [(*row, change) for row, change in expected]
        )


def test_feature_history_handles_late_empty_and_failed_batches(
    spark, awkward_dir, tmp_path
):
    raw_df = Inputs(spark, awkward_dir).read("price_bars")
    store = MarketFeatureHistory(spark, tmp_path)
    is_late = expr("bar_id % 97 = 5 OR date = '2024-06-25'").eqNullSafe(True)
    is_new_symbol = expr("symbol ILIKE '%zed%'").eqNullSafe(True)
    store.apply(raw_df.limit(0))
    store.apply(raw_df.where(~is_late & ~is_new_symbol))
    store.apply(raw_df.where(~is_late & is_new_symbol))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(StoredCalendar, "save")
        store.apply(raw_df.where(is_late))
    store.apply(raw_df.where(is_late))
    assert_same_rows(store.read(), sql_result(awkward_dir, "market_features"))


def test_restatement_rewrites_only_affected_month_partitions(spark, tmp_path):
    store = MarketFeatureHistory(spark, tmp_path)
    store.apply(bars(spark, *((n, n, "A", 10.0) for n in range(120))))
    store.apply(bars(spark, (500, 50, "A", 30.0)))
    rewritten = {
        path.name for path in (tmp_path / "features/version=2").glob("period=*")
    }
    assert rewritten == {"period=2024-02", "period=2024-03"}
    changed_df = store.read().where("ma_20d <> 10").select("date", "ma_20d")
    assert_same_rows(changed_df, [(day(n), 11.0) for n in range(50, 70)])


def test_latest_features_reflect_retracted_prices_and_new_trading_dates(
    spark, tmp_path
):
    store = LatestMarketFeatures(spark, tmp_path)
    columns = ("symbol", "date", "adj_close", "ret_1d")
    initial = [(1, 0, "A", 1.0), (2, 70, "A", 2.0), (3, 0, "B", 1.0), (4, 70, "B", 3.0)]
    store.apply(bars(spark, *initial, (5, 70, "C", 1.0)))
    store.apply(bars(spark, (6, 70, "A", None), (7, 70, "C", None), (8, 65, "D", 4.0)))
    expected = [
        ("A", day(0), 1.0, None),
        ("B", day(70), 3.0, None),
        ("D", day(65), 4.0, None),
    ]
    assert_same_rows(store.read().select(*columns), expected)


def test_titles_are_scored_once_and_batch_replay_is_idempotent(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    store = DailySentimentStore(
        spark, tmp_path, inputs.lexicon_scorer(), inputs.tone_model()
    )
    store.apply(inputs.headlines.limit(0), "empty")
    store.apply(inputs.headlines.where("landed_at < '2024-07-01'"), "first")
    for _ in range(2):
        store.apply(inputs.headlines, "second")
        assert_same_rows(
            store.read("second"), sql_result(awkward_dir, "refresh_daily_sentiment")
        )
    assert store.title_scores().toPandas().title.is_unique


class TitleLengthScorer:
    """Stub scorer that returns title length / 10 and counts the titles it scores."""

    def __init__(self, spark):
        self.n_scored = spark.sparkContext.accumulator(0)

    def add_scores(self, df):
        score_expr = (
            "if(title = 'unscorable', NULL, length(title) / 10) AS vader_compound"
        )
        df = with_read_counter(df.select("title"), self.n_scored)
        return df.selectExpr("title", score_expr, "string(NULL) AS finbert_sentiment")


def headlines(spark, *rows):
    """Build test headlines from (headline_id, date, title) tuples."""
    return table(spark, "headline_id long, date date, title string", rows)


def test_stored_title_scores_are_read_once_per_batch(spark, tmp_path, monkeypatch):
    scorer = TitleLengthScorer(spark)
    n_read = spark.sparkContext.accumulator(0)
    store = DailySentimentStore(spark, tmp_path, scorer)
    title_scores = store.title_scores
    monkeypatch.setattr(
        store, "title_scores", lambda: with_read_counter(title_scores(), n_read)
    )
    store.apply(
        headlines(spark, (1, day(0), "a"), (2, day(0), "bb"), (3, day(1), "a")), "first"
    )
    store.apply(headlines(spark, (4, day(1), "bb"), (5, day(40), "ccc")), "second")
    assert (n_read.value, scorer.n_scored.value) == (2, 3)


def test_daily_sentiment_with_nulls_and_duplicates_recovers_from_failed_batch(
    spark, tmp_path
):
    store = DailySentimentStore(spark, tmp_path, scorer := TitleLengthScorer(spark))
    batch1 = [
        (1, day(0), None),
        (2, day(0), "unscorable"),
        (3, None, "undated"),
        (4, day(1), "a"),
    ]
    batch2 = [
        (4, day(1), "bb"),
        (5, day(2), ""),
        (5, day(2), "ccc"),
        (None, day(2), "unscorable"),
    ]
    store.apply(headlines(spark, *batch1, *batch1), "first")
    store.apply(headlines(spark), "empty")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "replace")
        store.apply(headlines(spark, *batch2), "second")
    store.apply(headlines(spark, *batch2), "second")
    expected = [(day(0), 2, 0, 0.0), (day(1), 1, 0, 0.1), (day(2), 3, 3, 0.15)]
    assert_same_rows(store.read("second"), [(*row, "neutral") for row in expected])
    assert scorer.n_scored.value == store.title_scores().count() == 5


def test_reuses_title_scores_stored_at_table_root(spark, tmp_path):
    store = DailySentimentStore(spark, tmp_path, TitleLengthScorer(spark))
    existing_df = table(
        spark, store.title_scores().schema.toDDL(), [("a", -0.5, "negative")]
    )
    existing_df.write.parquet(f"{tmp_path}/title_scores")
    store.apply(headlines(spark, (1, day(0), "bb")), "first")
    store.apply(headlines(spark, (2, day(0), "a")), "second")
    assert_same_rows(store.read("second"), [(day(0), 2, 1, -0.15, "negative")])


def test_live_accuracy_requires_next_price_and_reflects_corrections(spark, tmp_path):
    store = LiveAccuracy(spark, tmp_path)
    score_df = table(
        spark, SCHEMAS["score_log"], [(1, "m", day(30), "A", 0.9, datetime(2024, 2, 1))]
    )
    store.apply(score_df, bars(spark, (1, 30, "A", 10.0)))
    assert collect_tuples(store.read()) == []
    store.apply(score_df.limit(0), bars(spark, (2, 33, "A", 11.0)))
    assert collect_tuples(store.read()) == [("m", day(30), 1, 1, 1.0)]
    store.apply(score_df.limit(0), bars(spark, (3, 31, "B", 5.0)))
    assert collect_tuples(store.read()) == []


def test_rerun_overwrites_only_its_date_range(spark, tmp_path):
    def make_signals(signal, *days):
        return [(day(n), "A", signal, 0.5, 0.0) for n in days]

    history = SignalHistory(spark, str(tmp_path))
    history.reset(table(spark, SIGNAL_SCHEMA, make_signals("old", 0, 20, 40, 70)))
    rerun_df = table(spark, SIGNAL_SCHEMA, make_signals("new", 0, 20, 21))
    history.replace_range(rerun_df, date(2024, 1, 15), date(2024, 2, 29))
    assert_same_rows(
        history.read(), [*make_signals("old", 0, 70), *make_signals("new", 20, 21)]
    )
