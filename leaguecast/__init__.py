"""League analytics and standings forecasts on Spark DataFrames.

The library turns raw season-file loads of football results into a typed match
table, per-team features at a fixed match cutoff, end-of-season labels, and
linear and boosted-tree forecasts of the final table. Every step is a function
from DataFrames to DataFrames, so one job covers any number of divisions and
seasons.
"""

from leaguecast.config import ForecastConfig

__all__ = ["ForecastConfig"]
