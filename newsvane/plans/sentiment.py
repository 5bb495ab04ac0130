"""Jobs that score headlines and aggregate the scores into news sentiment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsvane.models.tone_classifier import NaiveBayesSentimentModel
from newsvane.models.transformer import TransformerSentimentModel
from newsvane.operators import estimates, mood
from newsvane.operators.headlines import TOPICS, company_mentions, deduplicate_by_id
from newsvane.operators.lexicon_full import FullRuleScorer
from newsvane.operators.scoring import (
    SCORE_COLUMNS,
    TitleScorer,
    distinct_titles,
    score_unique_headlines,
    score_titles,
)
from newsvane.plans.shared import Inputs
from newsvane.storage.scratch import output_dir
from newsvane.storage.tables import write_table

SCORED_HEADLINES = "scored_headlines"


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``vader_compound`` for each distinct title using the lexicon and five context rules.

    The score ranges from -1 to 1, and is 0 for a title without sentiment words.
    """
    inputs = Inputs(spark, data_dir)
    return score_titles(distinct_titles(inputs.headlines), inputs.lexicon_scorer())


def lexicon_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``lexicon_sentiment``, but with the full VADER rule set, including idioms and emoji.

    Use this when scores must be comparable with other VADER results. Emoji descriptions come from
    the ``emoji_descriptions`` table if it exists, otherwise from their Unicode names.
    """
    inputs = Inputs(spark, data_dir)
    emoji_df = inputs.read_optional("emoji_descriptions")
    scorer = FullRuleScorer(inputs.read("sentiment_lexicon"), emoji_df)
    return score_titles(distinct_titles(inputs.headlines), scorer)


def headline_tone(
    spark: SparkSession, data_dir: str, *, tone_model: TitleScorer | None = None
) -> DataFrame:
    """Classify each distinct title as neutral, positive or negative, with class probabilities.

    The default model is loaded from the ``tone_weights`` table. Pass ``tone_model`` to use another
    model, which may define its own class names.
    """
    inputs = Inputs(spark, data_dir)
    return score_titles(
        distinct_titles(inputs.headlines), tone_model or inputs.tone_model()
    )


def transformer_headline_tone(
    spark: SparkSession, data_dir: str, *, model_dir: str
) -> DataFrame:
    """Like ``headline_tone``, but with a user-supplied pretrained transformer in ONNX format.

    Titles are truncated to 512 tokens. See ``TransformerSentimentModel.from_onnx`` for the
    expected contents of ``model_dir``.
    """
    model = TransformerSentimentModel.from_onnx(spark, model_dir)
    return headline_tone(spark, data_dir, tone_model=model)


def score_headlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tone_model: TitleScorer | None = None,
    tone_model_dir: str | None = None,
) -> DataFrame:
    """Write every archived headline with its lexicon score and tone.

    Headlines are deduplicated by ID, null titles become ``''``, and neither result is ever null.
    Tone comes from ``tone_model``, the transformer in ``tone_model_dir`` or ``tone_weights``, in
    that order of precedence.
    """
    inputs = Inputs(spark, data_dir, tone_model_dir)
    deduped_df = deduplicate_by_id(inputs.headlines, "source", "title", "url", "date")
    scored_df = score_titles(
        deduped_df, inputs.lexicon_scorer(), tone_model or inputs.tone_model()
    )
    path = f"{output_dir(spark, out_dir)}/{SCORED_HEADLINES}"
    return write_table(scored_df.selectExpr(*deduped_df.columns, *SCORE_COLUMNS), path)


def daily_sentiment(
    spark: SparkSession, data_dir: str, *, tone_model_dir: str | None = None
) -> DataFrame:
    """Aggregate headlines by date into the mean lexicon score and the most frequent tone.

    These aggregates feed the feature table. Late-arriving headlines count under their event date.
    """
    inputs = Inputs(spark, data_dir, tone_model_dir)
    return inputs.mood(inputs.tone_model())


def news_to_next_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per trading day, rolling news from non-trading days forward.

    A plain join on date drops weekend and holiday news. News is never assigned to an earlier day.
    """
    inputs = Inputs(spark, data_dir)
    scored_df = score_unique_headlines(inputs.headlines, inputs.lexicon_scorer())
    return mood.trading_day_sentiment(scored_df, inputs.calendar)


def topic_daily_sentiment(
    spark: SparkSession, data_dir: str, *, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Aggregate sentiment by date and topic, with each topic's share of that day's headlines.

    A headline counts once for every topic that it contains as a whole word.
    """
    inputs = Inputs(spark, data_dir)
    deduped_df = deduplicate_by_id(inputs.headlines, "date", "title").filter(
        "date IS NOT NULL AND title IS NOT NULL"
    )
    return mood.topic_sentiment(deduped_df, inputs.lexicon_scorer(), topics)


def company_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment per tracked symbol, using only the headlines that mention it.

    Overall daily sentiment is the same for all symbols; this isolates company-specific news.
    """
    inputs = Inputs(spark, data_dir)
    deduped_df = deduplicate_by_id(
        inputs.headlines.filter("date IS NOT NULL"), "date", "source", "title"
    )
    mentions_df = company_mentions(deduped_df, inputs.read("ticker_aliases"))
    return mood.company_sentiment(score_titles(mentions_df, inputs.lexicon_scorer()))


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the sign of the lexicon score against the predicted tone, per provider.

    The two should mostly agree. High off-diagonal counts suggest permuted class names.
    """
    inputs = Inputs(spark, data_dir)
    deduped_df = deduplicate_by_id(inputs.headlines, "source", "title")
    return mood.crosstab_scorers(
        score_titles(deduped_df, inputs.lexicon_scorer(), inputs.tone_model())
    )


def sampled_tone_shares(
    spark: SparkSession, data_dir: str, *, size: int = 1000
) -> DataFrame:
    """Estimate daily negative, neutral and positive shares from ``size`` headlines per day.

    Only the sample is classified, which limits inference cost. Results are exact for days with
    fewer headlines than ``size``.
    """
    inputs = Inputs(spark, data_dir)
    sample_df = estimates.sample_per_date(inputs.headlines, size)
    return estimates.tone_shares(sample_df, inputs.tone_model())


def train_tone_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: date = date(2024, 5, 1),
) -> DataFrame:
    """Train a tone model on the archive's manual labels and apply it to later headlines.

    Training uses only labels dated before ``train_before``, leaving later ones as a holdout set.
    The model is saved with its class names.
    """
    archive_df = Inputs(spark, data_dir).headlines
    columns = ("date", "tone_label", "title")
    path = f"{output_dir(spark, out_dir)}/tone_model"
    is_train = col("date") < train_before
    NaiveBayesSentimentModel.fit(
        deduplicate_by_id(archive_df.filter(is_train), *columns)
    ).save(path)
    holdout_df = deduplicate_by_id(archive_df.filter(~is_train), *columns)
    return score_titles(holdout_df, NaiveBayesSentimentModel.load(spark, path)).drop(
        "title"
    )
