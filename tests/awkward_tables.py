"""Generate small input tables with a high rate of edge cases.

All data is synthetic, including the malformed responses and corrupt files.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from newsvane.operators.headlines import PROVIDERS
from newsvane.schemas import PRICE_FIELDS

# Three date ranges separated by long gaps; the last spans the end of daylight saving time.
DAYS = [
    start_date + timedelta(offset)
    for start_date, n_days in (
        (date(2023, 12, 18), 24),
        (date(2024, 6, 20), 24),
        (date(2024, 10, 24), 52),
    )
    for offset in range(n_days)
]
TRADING_DAYS = [day for day in DAYS if day.weekday() < 5]
SYMBOLS = ("ACME", "BOLT", "00417", "ÉCLAIR", "ZED")
ALIASES = {
    "ACM": "ACME",
    "ACM-OLD": "ACME",
    "BLT": "BOLT",
    "00417.X": "00417",
    "NEW": "NEWCO",
}
LEXICON = [
    ("good", "word", 1.9),
    ("bad", "word", -1.9),
    ("great", "word", 3.1),
    ("naïve", "word", -1.1),
    ("meh", "word", 0.0),
    ("faint", "word", 0.1),
    ("very", "degree", 0.293),
    ("slightly", "degree", -0.293),
    ("not", "negation", 0.0),
    ("don't", "negation", 0.0),
]
WORDS = (
    "good GOOD Good bad BAD great naïve NAÏVE meh faint very VERY slightly not don't don’t but BUT "
    "Taiwan Taiwan's Taiwanese china DEFENSE non-military paramilitary 𝒜china china9 acme Acme's "
    'ACME bolt 00417 newco talks ! !!! ? , " \\ 📉 海峡 \n \r\n \u00a0'
).split(" ")
EDGE_CASE_TITLES = (
    None,
    "",
    " ",
    "NA",
    "null",
    "00417",
    "[Withdrawn]",
    "# note",
    "bad " * 520 + "great",
)
MALFORMED_BODIES = (
    None,
    "",
    "<html>",
    "null",
    '[{"articles": [{"title": "in an array"}], "data": [{"title": "in an array"}]}]',
    '{"articles": [{"title": "cut off"}], "data": [{"title": "cut off"}], "more": [1, ',
    '{"articles": [{"title": "trailing"}], "data": [{"title": "trailing"}]} x',
    '{"articles": [{"title": "closed twice"}], "data": [{"title": "closed twice"}]}}',
    '{"articles": [{"title": "goes on"}], "data": [{"title": "goes on"}]}, "more": 1',
    "{'articles': [{'title': 'single quotes'}], 'data': []}",
    '{"articles": [], "data": []}{"articles": []}',
    '{"articles": [], "data": []}, {"articles": []}',
    '{"articles": [{"title": "gap"}], "data": [{"title": "gap"}], "more": {"a" 1}}',
    '{"articles": [{"title": "cut in a list"}], "data": [{"title": "cut in a list"}',
    '{"status": "error"}',
    '{"articles": null, "data": null}',
    '{"articles": "[]", "data": 7}',
    '{"articles": {"title": "no list"}, "data": {"title": "no list"}}',
    '{"Articles": [{"title": "wrong name"}], "Data": [{"title": "wrong name"}]}',
    ' \n{"articles": [],\n "data": []}\n',
)
PRICE_FILES = (
    "",
    "date,symbol,adj_close\n",
    "date,symbol,close\n2024-01-02,ACME,3\n",
    '\ufeffSymbol, Date ,"Adj Close",remark,adj_close\r\n'
    ' acme ,2024-01-02T09:00,-1.5,"a, ""b""",7\r\n'
    '\r\n00417, 2024-01-03 ,"1,204.50",,8\r\n,2024-01-04,1,,9\r\nZED,2024-02-30,1,,1\r\n',
    "date,symbol,adj_close,volume\ndate,symbol,adj_close,volume\n2024-01-02,B,NA,10\n"
    '2024-01-02,B,NA,10\n2024-01-03,B,1\n2024-01-03,B,1,2,3\n2024-1-4,B,1,2\n2024-01-05,B,"2",NaN',
    "date,symbol,adj_close,volume,low\n2024-01-02,007,1.25,-3,None\n2024-01-02x,007,2,4,null\n",
)


def _make_timestamp(day: date, hours: float) -> datetime:
    return datetime.combine(day, time()) + timedelta(hours=hours)


def _maybe_edge_case(
    random: Random, default: object, *edge_cases: object, rate: float = 0.08
) -> object:
    return random.choice(edge_cases) if random.random() < rate else default


def _maybe_corrupt_symbol(random: Random, symbol: str) -> str | None:
    return _maybe_edge_case(
        random, symbol, symbol.lower(), f"\t{symbol}\u00a0\n", " ", None, rate=0.15
    )


def _maybe_corrupt_number(random: Random, value: float) -> float | None:
    return _maybe_edge_case(random, value, None, math.nan, math.inf, 0.0, -1.0)


def _generate_article(random: Random) -> dict:
    article_rng = Random(random.randrange(500))
    title = " ".join(article_rng.choices(WORDS, k=article_rng.randint(1, 9)))
    url = f"https://news.example/{_maybe_edge_case(random, article_rng.randrange(2000), 1, 2, 3, rate=0.03)}"
    return {
        "title": _maybe_edge_case(random, title, *EDGE_CASE_TITLES, rate=0.12),
        "url": _maybe_edge_case(random, url, None, None, ""),
    }


def _headline_archive(random: Random) -> list[dict]:
    transitive_duplicates = [
        {"title": f"link {(n + 1) // 2}", "url": f"chain/{n // 2}"} for n in range(40)
    ]
    articles = [
        *transitive_duplicates,
        *(_generate_article(random) for _ in range(900)),
    ]
    random.shuffle(articles)
    rows = []
    for index, article in enumerate(articles):
        day = _maybe_edge_case(
            random, random.choice(DAYS[:-9] + DAYS[-3:]), date(2024, 11, 3), rate=0.3
        )
        published_at = _make_timestamp(day, random.choice((0, 3, 6, 6, 11.5, 18)))
        rows.append(
            {
                "headline_id": 7 * index,
                "source": random.choice(PROVIDERS),
                **article,
                "date": _maybe_edge_case(random, day, None),
                "published_at": _maybe_edge_case(
                    random, published_at, None, published_at + timedelta(900)
                ),
                "lang": _maybe_edge_case(
                    random, "en", "EN", "de", " en", None, rate=0.3
                ),
                "country": _maybe_edge_case(random, "us", "US", "gb", None, rate=0.3),
                "tone_label": random.choice(
                    (None, "positive", "negative", "neutral", "Positive")
                ),
                "landed_at": published_at
                + timedelta(hours=random.choice((1, 1, 168, 169, 5000))),
            }
        )
    return rows


def _feed_payloads(random: Random) -> list[dict]:
    responses = [
        (source, body) for body in MALFORMED_BODIES for source in PROVIDERS[1:]
    ]
    for _ in range(60):
        source = random.choice(PROVIDERS)
        edge_cases = (None, {}, {"title": "without a url"})
        articles = [
            _maybe_edge_case(random, _generate_article(random), *edge_cases)
            for _ in range(6)
        ]
        responses.append(
            (
                source,
                json.dumps(
                    {"data" if source == "Mediastack" else "articles": articles}
                ),
            )
        )
    return [
        {
            "payload_id": n,
            "source": source,
            "fetched_at": _make_timestamp(random.choice(DAYS), 23.5),
            "body": body,
        }
        for n, (source, body) in enumerate(responses)
    ]


def _price_bars(random: Random) -> list[dict]:
    trading_days_by_symbol = {"BOLT": TRADING_DAYS[:30], "ZED": TRADING_DAYS[-8:]}
    rows = []
    for symbol in SYMBOLS:
        for day in trading_days_by_symbol.get(symbol, TRADING_DAYS):
            n_loads = random.choice(
                (3, 6) if symbol == "ACME" else (0, 1, 1, 1, 1, 1, 2)
            )
            for _ in range(n_loads):
                price = _maybe_corrupt_number(
                    random, random.choice((100.0, 100.0, 100.2, 101.0, 125.0))
                )
                load_offset_hours = _maybe_edge_case(
                    random, 16, -30, 24, 100, 9000, rate=0.25
                )
                rows.append(
                    {
                        "bar_id": len(rows),
                        "date": _maybe_edge_case(random, day, None, rate=0.02),
                        "symbol": _maybe_corrupt_symbol(random, symbol),
                        **dict.fromkeys(PRICE_FIELDS, price),
                        "low": _maybe_corrupt_number(random, 100.1),
                        "loaded_at": _make_timestamp(
                            day, 900 if day == date(2024, 11, 12) else load_offset_hours
                        ),
                    }
                )
    return rows


def _price_downloads(random: Random) -> list[dict]:
    rows = []
    for download_id in range(12):
        tickers = random.choices([*ALIASES, "UNKNOWN", None], k=5)
        fetched_at = _make_timestamp(DAYS[-1], random.randrange(2))
        for day in [
            date(2021, 1, 4),
            *TRADING_DAYS[5 * download_id : 5 * download_id + 25],
        ]:
            row = {"download_id": download_id, "date": day, "tickers": tickers}
            for field in PRICE_FIELDS:
                values = [
                    _maybe_corrupt_number(random, random.choice((100.0, 101.0, 125.0)))
                    for _ in tickers
                ]
                row[field] = _maybe_edge_case(random, values, None, values[:2])
            rows.append({**row, "fetched_at": fetched_at})
    return rows


def _trade_labels(random: Random) -> list[dict]:
    rows = []
    for label_id in range(400):
        day = random.choice(DAYS).isoformat()
        edge_case_dates = (
            None,
            "2024-02-30",
            "soon",
            f"\u00a0{day} ",
            f"{day}T10:00",
            f"{day}x",
            "2024-1-5",
        )
        rows.append(
            {
                "label_id": label_id,
                "date": _maybe_edge_case(random, day, *edge_case_dates, rate=0.2),
                "symbol": _maybe_corrupt_symbol(random, random.choice(SYMBOLS)),
                "direction": "up",
                "label": random.choice(
                    (" Buy\t", "BEAR", "1", "0", "true", "short", "1.0", "HOLD", None)
                ),
            }
        )
    return rows


def _score_log(random: Random) -> list[dict]:
    scores_by_model = {
        "graded": (0.0, 0.3, 0.35, 0.4, 0.5, 0.55, 0.6, 0.7, 0.93, 1.0),
        "bullish": (1.0,),
    }
    scores_by_model |= {"unsure": (0.5,), "rare": (0.1, 0.9)}
    rows = []
    for score_id in range(700):
        (model,), day = random.choices(
            list(scores_by_model), (60, 20, 10, 2)
        ), random.choice(DAYS)
        rows.append(
            {
                "score_id": score_id,
                "model": model,
                "date": day,
                "symbol": _maybe_edge_case(random, random.choice(SYMBOLS), "acme"),
                "score": _maybe_edge_case(
                    random,
                    random.choice(scores_by_model[model]),
                    None,
                    math.nan,
                    1.5,
                    -0.1,
                ),
                "scored_at": _make_timestamp(day, random.choice((20, 20, 4000))),
            }
        )
    return rows


def _tension_scores(random: Random) -> list[dict]:
    return [
        {
            "date": _maybe_edge_case(random, day, None),
            "strait_tension": _maybe_edge_case(
                random, random.random(), None, math.nan, math.inf
            ),
            "border_tension": _maybe_edge_case(random, 0.25, None),
            "cloud_cover": random.random(),
        }
        for day in [*DAYS, *random.choices(DAYS, k=20), TRADING_DAYS[-1]]
    ]


def _generate_forest_trees(random: Random) -> list[dict]:
    thresholds = {
        "vader_compound": (0.01234,),
        "strait_tension": (0.0, 0.5),
        "ret_1d": (0.0, -0.05),
        "ma_20d": (104.1234,),
        "vol_10d": (0.1,),
        "volume": (100.0,),
        "unheard_of_tension": (-0.5, 0.0),
        "sym_ACME": (-0.5, 0.0, 0.5, 1.0),
        "sym_GONE": (0.5,),
    }

    def build_subtree(nodes: list[dict], depth: int) -> int:
        node_index = len(nodes)
        node = dict.fromkeys(("feature", "threshold", "left_node", "right_node"))
        nodes.append({**node, "up_share": None})
        if depth == 0:
            nodes[node_index]["up_share"] = random.random()
        else:
            feature = random.choice(list(thresholds))
            nodes[node_index].update(
                feature=feature, threshold=random.choice(thresholds[feature])
            )
            nodes[node_index].update(
                right_node=build_subtree(nodes, depth - 1),
                left_node=build_subtree(nodes, depth // 2),
            )
        return node_index

    trees = [{"tree_id": 3 * index, "nodes": []} for index in range(6)]
    for depth, tree in enumerate(trees):
        build_subtree(tree["nodes"], depth)
    return trees


def write_input_tables(folder: Path, seed: int = 1) -> None:
    """Write every input table as Parquet, adding duplicate rows to the fact tables."""
    random = Random(seed)
    tables = {
        "forest_trees": _generate_forest_trees(random),
        "price_files": [
            {"file_id": n, "file_name": "prices.csv", "content": content}
            for n, content in enumerate(PRICE_FILES)
        ],
        "ticker_aliases": [
            {"ticker": ticker, "symbol": symbol} for ticker, symbol in ALIASES.items()
        ],
        "sentiment_lexicon": [
            {"token": t, "kind": kind, "valence": v} for t, kind, v in LEXICON
        ],
        "emoji_descriptions": [{"token": "📉", "description": "very bad chart"}],
        "tone_weights": [
            {
                "token": token,
                "w_neutral": neutral,
                "w_positive": positive,
                "w_negative": negative,
            }
            for token, neutral, positive, negative in (
                ("[bias]", 50, 0, 0),
                ("good", 0, 50, 0),
                ("great", 0, 900_000, 0),
                ("bad", 0, 0, 100),
                ("naïve", -60, 0, 0),
            )
        ],
    }
    fact_generators = (
        _headline_archive,
        _feed_payloads,
        _price_bars,
        _price_downloads,
        _trade_labels,
    )
    for generate_rows in (*fact_generators, _score_log, _tension_scores):
        rows = generate_rows(random)
        rows += random.choices(rows, k=len(rows) // 10)
        tables[generate_rows.__name__.lstrip("_")] = random.sample(rows, len(rows))
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
