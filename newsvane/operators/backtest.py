"""Backtest the returns of trading signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lead, lit, product

from newsvane.functions.signals import position_return, trade_signal
from newsvane.operators.relational import cross_join_values
from newsvane.storage.scratch import materialize


def compare_thresholds(
    outcomes: DataFrame, buy_pcts: Sequence[int], sell_pcts: Sequence[int]
) -> DataFrame:
    """Compute signal counts, hit rate and mean return per model and threshold pair (in percent).

    Rows on the same side of every threshold get the same signal for any given pair. They are
    pre-aggregated, so only a few rows per model are cross joined with the threshold grid.
    """
    conditions = [f"p_up >= {pct} / 100" for pct in buy_pcts]
    conditions += [f"p_up > {pct} / 100" for pct in sell_pcts]
    band = expr(" + ".join(f"int({condition})" for condition in conditions)).alias(
        "band"
    )
    band_totals = outcomes.groupBy("model", band).agg(
        expr("min(p_up) AS p_up"),
        expr("count(*) AS n_rows"),
        expr("sum(label) AS n_up"),
        expr("sum(fwd_return) AS moves"),
    )
    signal = trade_signal("p_up", expr("buy_pct / 100"), expr("sell_pct / 100"))
    n_hits = "sum(CASE signal WHEN 'BUY' THEN n_up WHEN 'SELL' THEN n_rows - n_up END)"
    n_trades = "sum(n_rows) FILTER (WHERE signal <> 'HOLD')"
    return (
        cross_join_values(band_totals, buy_pct=buy_pcts, sell_pct=sell_pcts)
        .withColumn("signal", signal)
        .withColumn("earned", position_return("signal", "moves"))
        .groupBy("model", "buy_pct", "sell_pct")
        .agg(
            expr("sum(if(signal = 'BUY', n_rows, 0)) AS n_buy"),
            expr("sum(if(signal = 'SELL', n_rows, 0)) AS n_sell"),
            expr("sum(if(signal = 'HOLD', n_rows, 0)) AS n_hold"),
            expr(f"{n_hits} / {n_trades} AS hit_rate"),
            expr(f"sum(earned) / {n_trades} AS mean_return"),
        )
    )


def equity_curve(outcomes: DataFrame) -> DataFrame:
    """Compute the equal-weighted return, cumulative growth and drawdown per model and date."""
    window = (
        Window.partitionBy("model")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak = greatest(F.max("growth").over(window), lit(1.0))
    return (
        outcomes.withColumn("earned", position_return("signal", "fwd_return"))
        .groupBy("model", "date")
        .agg(
            expr("count(earned) AS n_positions"),
            expr("coalesce(avg(earned), 0D) AS day_return"),
        )
        .withColumn("growth", product(expr("1 + day_return")).over(window))
        .withColumn("drawdown", 1 - col("growth") / peak)
    )


def returns_after_costs(outcomes: DataFrame, cost_bp: float) -> DataFrame:
    """Compute equal-weighted portfolio turnover and return net of costs per model and date.

    Turnover is the sum of absolute changes in symbol weights since the model's previous date, so
    opening the portfolio is 1 and reversing it is 2. Each unit costs ``cost_bp`` basis points.
    """
    outcomes = materialize(
        outcomes.select("model", "date", "symbol", "signal", "fwd_return")
    )
    window = Window.partitionBy("model").orderBy("date")
    daily_returns = equity_curve(outcomes).withColumn(
        "next_date", lead("date").over(window)
    )
    daily_returns = materialize(daily_returns.drop("growth", "drawdown"))
    turnover = (
        outcomes.filter("signal <> 'HOLD'")
        .join(daily_returns, ["model", "date"])
        .selectExpr("*", "if(signal = 'BUY', 1, -1) / n_positions AS weight")
        .selectExpr(
            "model",
            "symbol",
            "stack(2, date, weight, next_date, -weight) AS (date, trade)",
        )
        .groupBy("model", "date", "symbol")
        .agg(expr("abs(sum(trade)) AS traded"))
        .groupBy("model", "date")
        .agg(expr("sum(traded) AS turnover"))
    )
    return (
        daily_returns.join(turnover, ["model", "date"], "left")
        .selectExpr("model", "date", "day_return", "coalesce(turnover, 0D) AS turnover")
        .withColumn(
            "net_return", col("day_return") - col("turnover") * (cost_bp / 10_000)
        )
        .withColumn("net_growth", product(expr("1 + net_return")).over(window))
    )
