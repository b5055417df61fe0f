"""Constants that define a forecast: match cutoff, eligibility, scoring and splits."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ForecastConfig:
    """Everything the feature, spine and model steps hard-code.

    cutoff: features see each team's first ``cutoff`` matches of a season.
    min_matches: spine rows need at least this many matches at the cutoff.
    form_windows: the recent-form averages, counted back from the cutoff.
    prediction_season: the season being forecast; its rows are never trained on.
    """

    cutoff: int = 31
    min_matches: int = 29
    form_windows: tuple[int, ...] = (5, 10)
    win_points: int = 3
    draw_points: int = 1
    prediction_season: str = "2025/26"
    season_length: int = 38
    seed: int = 42
    test_fraction: float = 0.2
    auto_split_min_rows: int = 500
    auto_split_max_fraction_rows: int = 50_000
    auto_split_fixed_rows: int = 10_000
    boosted_trees: int = 100
    boosted_depth: int = 3
    boosted_rate: float = 0.1


DEFAULT = ForecastConfig()

# Keys of a team-season row in every table from team_matches on.
TEAM_SEASON_KEYS = ("div", "season", "team")
DIV_SEASON_KEYS = ("div", "season")
