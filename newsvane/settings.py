"""User-configurable settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LabelSettings:
    """Settings for deriving training labels from prices.

    ``horizon`` is in trading days, and a price move must exceed ``threshold`` to be labeled. Both
    apply when ``use_threshold`` is set or the feature table has no label column.
    """

    use_threshold: bool = False
    horizon: int = 1
    threshold: float = 0.003

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError(f"horizon must be at least 1, got {self.horizon}")
        if not self.threshold >= 0:
            raise ValueError(f"threshold must not be negative, got {self.threshold}")


@dataclass(frozen=True)
class SignalThresholds:
    """Probability thresholds: BUY at or above ``buy``, otherwise SELL at or below ``sell``."""

    buy: float = 0.60
    sell: float = 0.40


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. A ``max_depth`` of None means unlimited depth.

    ``max_rows_per_tree`` caps each tree's training sample, and therefore the model size. Trees are
    distributed across ``n_groves`` tasks, each of which draws its own sample from the full training
    set. Numeric features are split only at the boundaries of ``n_bins`` quantile bins.
    """

    n_trees: int = 300
    max_depth: int | None = None
    min_leaf: int = 3
    seed: int = 42
    max_rows_per_tree: int = 20_000
    n_groves: int = 8
    n_bins: int = 32

    def __post_init__(self) -> None:
        if not (2 <= self.n_bins <= 127 and self.max_rows_per_tree <= 2_000_000):
            raise ValueError(
                "n_bins must be from 2 to 127, max_rows_per_tree at most 2,000,000"
            )
        for name in (
            "n_trees",
            "max_depth",
            "min_leaf",
            "max_rows_per_tree",
            "n_groves",
        ):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, got {value}")


@dataclass(frozen=True)
class TopicRequest:
    """Query parameters for one news provider. A language or country of None matches any."""

    keywords: tuple[str, ...]
    language: str | None = "en"
    country: str | None = None
