"""Declared schemas of the input tables. Tables may contain additional columns."""

PRICE_FIELDS = ("adj_close", "close", "open", "high", "low", "volume")

_BAR_VALUES = ", ".join(f"{field} double" for field in PRICE_FIELDS)
_DOWNLOAD_VALUES = ", ".join(f"{field} array<double>" for field in PRICE_FIELDS)

PANEL_SCHEMA = f"date date, symbol string, {_BAR_VALUES}"

SCHEMAS = {
    "feed_payloads": "payload_id bigint, source string, fetched_at timestamp_ntz, body string",
    "headline_archive": (
        "headline_id bigint, source string, title string, url string, date date, "
        "published_at timestamp_ntz, lang string, country string, tone_label string, "
        "landed_at timestamp_ntz"
    ),
    "price_bars": f"bar_id bigint, {PANEL_SCHEMA}, loaded_at timestamp_ntz",
    "price_downloads": (
        f"download_id bigint, date date, tickers array<string>, {_DOWNLOAD_VALUES}, "
        "fetched_at timestamp_ntz"
    ),
    "price_files": "file_id bigint, file_name string, content string",
    "ticker_aliases": "ticker string, symbol string",
    "trade_labels": "label_id bigint, date string, symbol string",
    "score_log": (
        "score_id bigint, model string, date date, symbol string, score double, "
        "scored_at timestamp_ntz"
    ),
    "tension_scores": "date date",
    "sentiment_lexicon": "token string, kind string, valence double",
    "emoji_descriptions": "token string, description string",
    "tone_weights": "token string",
    "forest_trees": (
        "tree_id bigint, nodes array<struct<"
        "feature: string, threshold: double, left_node: int, right_node: int, up_share: double>>"
    ),
}
