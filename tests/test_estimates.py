"""Tests that sketch and sample estimates stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from newsvane.operators.estimates import sample_per_date
from newsvane.plans import features, news, sentiment
from tests.support import sql_result, collect_tuples


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_headlines_within_tolerance(spark, folder):
    articles = {}
    for row in sql_result(folder, "unique_headlines").to_pylist():
        for source in (row["source"], None) if row["date"] and row["title"] else ():
            for month in (row["date"].replace(day=1), None):
                articles.setdefault((source, month), set()).add(
                    (row["title"], row["url"])
                )
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(news.approx_distinct_headlines(spark, folder))
    }
    assert estimates == pytest.approx(
        {key: len(group) for key, group in articles.items()}, rel=0.03
    )


def test_approx_unscored_words_finds_heavy_hitters(spark, folder):
    headlines = sql_result(folder, "unique_headlines").to_pandas()
    english_headlines = headlines[headlines.lang.str.lower() == "en"]
    tokens = english_headlines.merge(
        sql_result(folder, "title_tokens").to_pandas(), on="title"
    ).token.dropna()
    counts = Counter(
        tokens[
            ~tokens.isin(pd.read_parquet(f"{folder}/sentiment_lexicon.parquet").token)
        ]
    )
    estimates = dict(collect_tuples(news.approx_unscored_words(spark, folder)))
    total = counts.total()
    assert estimates.keys() >= {
        token for token, count in counts.items() if count >= 0.005 * total
    }
    assert min(counts[token] for token in estimates) >= 0.004 * total
    assert estimates == pytest.approx(
        {token: counts[token] for token in estimates}, abs=0.0005 * total
    )


def test_approx_feature_quantiles_within_rank_error(spark, folder):
    labeled_features = sql_result(folder, "build_labeled_features").to_pandas()
    estimates = collect_tuples(features.approx_feature_quantiles(spark, folder))
    assert len(estimates) == 8 * 7
    for feature, pct, n_values, value in estimates:
        values = labeled_features[feature].dropna()
        assert n_values == len(values)
        assert (values < value - 1e-9).mean() <= pct / 100 + 0.002
        assert (values <= value + 1e-9).mean() >= pct / 100 - 0.002


def test_sentiment_shares_are_exact_up_to_sample_size_and_approximate_above(
    spark, folder
):
    scored = sql_result(folder, "score_headlines").to_pandas()
    counts = pd.crosstab(scored.date, scored.finbert_sentiment)
    daily_estimates = collect_tuples(sentiment.sampled_tone_shares(spark, folder))
    assert sorted(row[0] for row in daily_estimates) == list(counts.index)
    for date, n_headlines, n_sampled, *shares in daily_estimates:
        assert (n_headlines, n_sampled) == (
            counts.loc[date].sum(),
            min(n_headlines, 1000),
        )
        tolerance = 0.06 if n_sampled < n_headlines else 1e-12
        assert shares == pytest.approx(
            list(counts.loc[date] / n_headlines), abs=tolerance
        )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    archive = spark.range(20_000).select(
        expr("id DIV 2 AS headline_id"),
        expr("DATE '2024-01-01' AS date"),
        expr("'' AS title"),
    )
    sampled_ids, repartitioned_ids = (
        sorted(row.headline_id for row in sample_per_date(df, 400).collect())
        for df in (archive, archive.repartition(3))
    )
    assert sampled_ids == repartitioned_ids and len(set(sampled_ids)) == 400
    assert sum(sampled_ids) / 400 == pytest.approx(5000, abs=500)
