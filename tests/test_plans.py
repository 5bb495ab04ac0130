"""Scalability checks on physical plans: shuffles, pushdown, column pruning and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from newsvane.cli import jobs
from newsvane.operators.headlines import company_mentions
from newsvane.operators.skew import join_salted
from newsvane.operators.vocabulary import Vocabulary
from newsvane.plans.shared import Inputs
from newsvane.sources.downloads import map_tickers
from tests.support import assert_same_rows, session_settings, sql_result


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_shuffles_panel_once_and_avoids_python_udfs(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    plan = get_physical_plan(inputs.features(inputs.tone_model()))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert not re.search(
        "Python|Pandas|Arrow|SortMergeJoin|NestedLoop|Cartesian|SinglePartition", plan
    )
    assert "ReadSchema: struct<headline_id:bigint,title:string,date:date>" in plan


def test_daily_sentiment_does_not_shuffle_by_title_on_multi_partition_input(
    spark, small_dir
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        sentiment_df = jobs()["daily_sentiment"](spark, small_dir)
    shuffles = re.findall("Exchange .*", get_physical_plan(sentiment_df))
    assert any("headline_id" in line for line in shuffles) and "title" not in "".join(
        shuffles
    )
    assert_same_rows(sentiment_df, sql_result(small_dir, "daily_sentiment"))


def test_vocabulary_join_spreads_skewed_token_across_partitions(spark, many_partitions):
    tokens_df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, 'in', string(id)) AS token"
    )
    vocab_df = spark.range(9).selectExpr(
        "if(id = 0, 'in', string(id)) AS token", "id AS weight"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = Vocabulary(vocab_df, max_inline=2).entries_of(tokens_df)
        partition_sizes = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_market_features_prune_unused_price_columns(spark, small_dir):
    plan = get_physical_plan(jobs()["market_features"](spark, small_dir))
    assert "adj_close:double" in plan and "volume" not in plan


def test_latest_day_features_push_down_date_filters(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    plan = get_physical_plan(inputs.features_on(inputs.calendar.last(1)))
    for table, start_index in (("price_bars", -20), ("headline_archive", -1)):
        pushed_filter = re.escape(
            f"GreaterThanOrEqual(date,{inputs.calendar.dates[start_index]})"
        )
        assert re.search(f"{table}.parquet.*PushedFilters.*{pushed_filter}", plan)


@pytest.mark.parametrize("job", ["newest_headlines_per_source", "top_signals_per_day"])
def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, small_dir, job):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(jobs()[job](spark, small_dir))
    )


def test_calendar_lookup_is_not_evaluated_per_headline(spark, small_dir):
    plan = get_physical_plan(jobs()["news_to_next_trading_day"](spark, small_dir))
    assert not re.search(r"Filter .*lambdafunction", plan)


def test_company_mentions_handles_skew_when_aliases_exceed_broadcast_limit(
    spark, many_partitions
):
    titles_df = spark.range(3000).selectExpr(
        "id AS headline_id", "if(id % 3 = 0, 'hot', 'x') AS title"
    )
    aliases_df = spark.range(100).selectExpr("if(id < 2, 'HOT', id || 'Y') AS symbol")
    mentions_df = company_mentions(titles_df, aliases_df, max_broadcast=10)
    partition_sizes = [
        n for _, n in mentions_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 400
    assert "Broadcast" not in get_physical_plan(mentions_df)


def test_salted_join_returns_correct_rows_and_balances_skewed_key(
    spark, many_partitions
):
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id + 1 AS successor")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_salted(skewed_df, lookup_df, "key", "left")
        result = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(result.id) == list(range(60_000))
    assert result.successor.equals((result.key + 1).where(result.key < 30_000))
    assert result.task.value_counts(normalize=True).max() < 0.25


def test_map_tickers_handles_skew_when_aliases_exceed_broadcast_limit(
    spark, many_partitions
):
    tickers_df = spark.range(30_000).selectExpr(
        "id", "'T' || if(id % 2 = 0, 0, id) AS ticker"
    )
    aliases_df = spark.range(20_000).selectExpr(
        "'T' || id AS ticker", "'S' || id AS symbol"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = map_tickers(tickers_df, aliases_df, max_broadcast=10)
        partition_sizes = [
            n for _, n in salted_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert "Broadcast" not in get_physical_plan(salted_df)
        assert sorted(salted_df.collect()) == sorted(
            map_tickers(tickers_df, aliases_df).collect()
        )
    assert sum(partition_sizes) == 25_000 and max(partition_sizes) < 7_500
