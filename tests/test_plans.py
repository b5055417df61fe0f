"""The physical plans keep their intended shape: pruned scans and limits before shuffles."""

import contextlib
import io

from leaguecast.plans import reports, standings
from tests.compare import scale_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return [line for line in text.splitlines() if "ReadSchema" in line or "FileScan parquet" in line]


def test_scans_read_only_the_columns_a_job_needs(spark):
    text = plan_text(reports.head_to_head(spark, scale_dir("sf0.01")))
    scans = " ".join(read_schemas(text))
    for needed in ("home_team", "away_team", "ftr", "fthg", "ftag"):
        assert needed in scans
    for unused in ("referee", "psh", "avgch", "hy", "time"):
        assert f"{unused}:" not in scans


def _features(spark):
    from leaguecast.operators import features as feat
    from leaguecast.operators.team_matches import FEATURE_MEASURES
    return feat.team_season_features(standings.staged_for(spark, scale_dir("sf0.01"), FEATURE_MEASURES))
