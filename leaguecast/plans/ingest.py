"""Jobs over the loads: current loads, seasons, headers, reconciliation and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.operators import loads
from leaguecast.operators.staging import STAGED_COLUMNS, current_lines, staged_matches
from leaguecast.plans.reference_sql import STAGED_CTES, with_ctes
from leaguecast.sources.sinks import publish_table, publish_view, read_published
from leaguecast.sources.tables import read_raw

CURRENT_ROWS_TABLE = "current_rows"
QUARANTINE_TABLE = "quarantined_rows"
CLEAN_ROWS_TABLE = "clean_rows"

RELOAD_COLUMNS = ("file_id", "line_no", "div", "season", "date", "home_team", "away_team",
                  "fthg", "ftag", "ftr")


def reload_current_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep only the latest load of each season file and publish it as the raw table.

    Each publish replaces the table as a whole, so rerunning, or rerunning after a
    stop, gives the same rows, and applying loads one at a time ends where
    applying them all at once does.
    """
    raw = read_raw(spark, base_dir)
    current = current_lines(raw.match_rows, raw.season_files)
    publish_table(current, CURRENT_ROWS_TABLE)
    return read_published(spark, CURRENT_ROWS_TABLE).select(*RELOAD_COLUMNS)


RELOAD_CURRENT_SEASON_SQL = with_ctes(STAGED_CTES, "SELECT " + ", ".join(RELOAD_COLUMNS) + " FROM current_rows")


def derive_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every load's season from its file name, beside the season its rows carry."""
    raw = read_raw(spark, base_dir)
    return loads.derive_seasons(raw.season_files, raw.match_rows).select(
        "file_id", "file_name", "season_code", "season", "given_season", "conflict")


DERIVE_SEASON_SQL = with_ctes(STAGED_CTES, """,
given AS (
  SELECT file_id, CASE WHEN min(season) = max(season) THEN min(season) END AS given_season
  FROM match_rows GROUP BY file_id
)
SELECT f.file_id, f.file_name, CASE WHEN f.season_code <> '' THEN f.season_code END AS season_code,
  f.file_season AS season, g.given_season,
  coalesce(g.given_season IS NOT NULL AND g.given_season IS DISTINCT FROM f.file_season, FALSE) AS conflict
FROM file_season f LEFT JOIN given g USING (file_id)""")


def sanitize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load's raw header names as distinct legal lower-case column names."""
    return loads.sanitize_headers(read_raw(spark, base_dir).season_files)


SANITIZE_HEADERS_SQL = r"""
WITH entries AS (
  SELECT file_id, CAST(pos AS INTEGER) AS position, header[pos] AS raw_name
  FROM (SELECT file_id, header, generate_subscripts(header, 1) AS pos FROM season_files)
),
based AS (
  SELECT *, CASE WHEN b2 IN ('as','by','to','on','in','or','and','not','is','from','select') THEN b2 || '_' ELSE b2 END AS base
  FROM (SELECT *, CASE WHEN regexp_matches(b1, '^[0-9]') THEN '_' || b1 ELSE b1 END AS b2
        FROM (SELECT *, regexp_replace(lower(raw_name), '[^a-z0-9_]', '_', 'g') AS b1 FROM entries))
)
SELECT file_id, position, raw_name,
  CASE WHEN nth = 1 THEN base ELSE base || '_' || CAST(nth AS VARCHAR) END AS clean_name
FROM (SELECT *, row_number() OVER (PARTITION BY file_id, base ORDER BY position) AS nth FROM based)
"""


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load's row count against the lines the file declared."""
    raw = read_raw(spark, base_dir)
    return loads.reconcile_loads(raw.season_files, raw.match_rows)


LOAD_RECONCILIATION_SQL = """
WITH per_load AS (
  SELECT file_id, count(*) AS loaded_rows, count(DISTINCT line_no) AS distinct_lines,
    count(*) FILTER (WHERE div IS NULL AND home_team IS NULL AND away_team IS NULL) AS blank_rows
  FROM match_rows GROUP BY file_id
),
counted AS (
  SELECT s.file_id, s.file_name, s.declared_rows,
    CAST(coalesce(p.loaded_rows, 0) AS BIGINT) AS loaded_rows,
    CAST(coalesce(p.distinct_lines, 0) AS BIGINT) AS distinct_lines,
    CAST(coalesce(p.blank_rows, 0) AS BIGINT) AS blank_rows
  FROM season_files s LEFT JOIN per_load p USING (file_id)
)
SELECT file_id, file_name, declared_rows, loaded_rows, distinct_lines,
  loaded_rows - distinct_lines AS duplicate_rows, blank_rows,
  CASE WHEN distinct_lines = declared_rows AND loaded_rows = distinct_lines THEN 'ok'
       WHEN distinct_lines = declared_rows THEN 'duplicated' ELSE 'mismatch' END AS status
FROM counted
"""


def identical_reloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reloads that brought nothing new, so that later layers need not be rebuilt for them."""
    raw = read_raw(spark, base_dir)
    return loads.identical_reloads(raw.season_files, raw.match_rows)


IDENTICAL_RELOADS_SQL = """
WITH content AS (
  SELECT file_id, list(line ORDER BY line_no) AS lines
  FROM (SELECT DISTINCT file_id, line_no, regexp_replace(CAST(to_json(m) AS VARCHAR), '"file_id":[0-9]+,', '') AS line FROM match_rows m)
  GROUP BY file_id
),
loads AS (
  SELECT file_id, file_name, lag(file_id) OVER (PARTITION BY file_name ORDER BY loaded_at, file_id) AS previous_file_id
  FROM season_files
)
SELECT l.file_id, l.file_name, l.previous_file_id, a.lines IS NOT DISTINCT FROM b.lines AS same_content
FROM loads l LEFT JOIN content a ON a.file_id = l.file_id LEFT JOIN content b ON b.file_id = l.previous_file_id
WHERE l.previous_file_id IS NOT NULL"""


def header_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each raw column first and last appeared in each division's files."""
    return loads.header_drift(read_raw(spark, base_dir).season_files)


HEADER_DRIFT_SQL = with_ctes(STAGED_CTES, """,
listed AS (
  SELECT DISTINCT s.file_id, s.div, f.file_season AS season, unnest(s.header) AS raw_name
  FROM season_files s JOIN file_season f USING (file_id)
),
files AS (SELECT div, count(*) AS files FROM season_files GROUP BY div)
SELECT l.div, l.raw_name, min(l.season) AS first_season, max(l.season) AS last_season,
  count(*) AS files_with, CAST(any_value(f.files) - count(*) AS BIGINT) AS files_without
FROM listed l JOIN files f USING (div)
GROUP BY l.div, l.raw_name""")


def infer_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type the loader would detect for each header column of each load."""
    raw = read_raw(spark, base_dir)
    return loads.infer_column_types(raw.season_files, raw.match_rows)


def _infer_sql() -> str:
    # Columns of the raw match table that hold file values.
    cols = ["div", "season", "date", "time", "home_team", "away_team", "fthg", "ftag", "ftr", "hthg",
            "htag", "htr", "referee", "hs", "as_", "hst", "ast", "hf", "af", "hc", "ac", "hy", "ay",
            "hr", "ar", "psh", "psd", "psa", "avgh", "avgd", "avga", "psch", "pscd", "psca", "avgch",
            "avgcd", "avgca"]
    unions = "\n  UNION ALL ".join(f"SELECT file_id, '{c}' AS col, {c} AS v FROM match_rows" for c in cols)
    return rf"""
WITH vals AS (
  {unions}
),
shapes AS (
  SELECT file_id, col, count(v) AS n,
    count(*) FILTER (WHERE regexp_full_match(v, '-?\d+')) AS ints,
    count(*) FILTER (WHERE regexp_full_match(v, '(-?(\d+\.?\d*|\.\d+)|NaN)')) AS decs,
    count(*) FILTER (WHERE regexp_full_match(v, '(\d\d/\d\d/\d\d|\d\d/\d\d/\d\d\d\d|\d\d\d\d-\d\d-\d\d)')) AS dates
  FROM vals GROUP BY file_id, col
),
headers AS (
  SELECT DISTINCT file_id, raw_name,
    CASE raw_name WHEN 'HomeTeam' THEN 'home_team' WHEN 'AwayTeam' THEN 'away_team' WHEN 'AS' THEN 'as_'
         ELSE lower(raw_name) END AS col
  FROM (SELECT file_id, unnest(header) AS raw_name FROM season_files)
)
SELECT h.file_id, h.raw_name,
  CASE WHEN coalesce(s.n, 0) = 0 THEN 'null' WHEN s.ints = s.n THEN 'bigint' WHEN s.decs = s.n THEN 'double'
       WHEN s.dates = s.n THEN 'date' ELSE 'string' END AS detected,
  CAST(coalesce(s.n, 0) AS BIGINT) AS non_null
FROM headers h LEFT JOIN shapes s USING (file_id, col)
"""


INFER_COLUMN_TYPES_SQL = _infer_sql()


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-load rows that cannot feed standings, each with the first reason found.

    Quarantined rows and the rows fit for staging are published as two tables.
    """
    raw = read_raw(spark, base_dir)
    bad, good = loads.split_quarantine(current_lines(raw.match_rows, raw.season_files))
    publish_table(bad, QUARANTINE_TABLE)
    publish_table(good, CLEAN_ROWS_TABLE)
    return read_published(spark, QUARANTINE_TABLE).select("file_id", "line_no", "reason")


QUARANTINE_BAD_ROWS_SQL = with_ctes(STAGED_CTES, r""",
checked AS (
  SELECT file_id, line_no,
    CASE
      WHEN div IS NULL AND home_team IS NULL AND away_team IS NULL THEN 'blank'
      WHEN home_team IS NULL OR away_team IS NULL THEN 'no_team'
      WHEN home_team = away_team THEN 'same_team'
      WHEN NOT coalesce(regexp_full_match(date, '\d\d/\d\d/\d\d\d\d') AND try_strptime(date, '%d/%m/%Y') IS NOT NULL
                     OR regexp_full_match(date, '\d\d\d\d-\d\d-\d\d') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
                     OR regexp_full_match(date, '\d\d/\d\d/\d\d') AND try_strptime(date, '%d/%m/%y') IS NOT NULL, FALSE)
        THEN 'bad_date'
      WHEN NOT coalesce(trim(ftr) IN ('H', 'D', 'A'), FALSE) THEN 'no_result'
      WHEN NOT coalesce(regexp_full_match(fthg, '\d+') AND regexp_full_match(ftag, '\d+'), FALSE) THEN 'bad_goals'
      WHEN trim(ftr) <> CASE WHEN CAST(fthg AS BIGINT) > CAST(ftag AS BIGINT) THEN 'H'
                             WHEN CAST(fthg AS BIGINT) < CAST(ftag AS BIGINT) THEN 'A' ELSE 'D' END THEN 'result_mismatch'
      WHEN as_ IS NOT NULL AND NOT regexp_full_match(as_, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN 'bad_shots'
    END AS reason
  FROM current_rows
)
SELECT file_id, line_no, reason FROM checked WHERE reason IS NOT NULL""")


CORRECTION_AUDIT_COLUMNS = ("file_name", "old_file_id", "new_file_id", "home_team", "away_team",
                            "date", "column_name", "old_value", "new_value")


def correction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audited match values that changed between consecutive loads of one file."""
    raw = read_raw(spark, base_dir)
    return loads.correction_audit(raw.season_files, raw.match_rows).select(*CORRECTION_AUDIT_COLUMNS)


def _audit_sql() -> str:
    unpivot = "\n  UNION ALL ".join(
        f"SELECT file_name, old_file_id, new_file_id, home_team, away_team, date, '{c}' AS column_name, "
        f"o_{c} AS old_value, n_{c} AS new_value FROM both_loads" for c in loads.AUDITED_COLUMNS)
    firsts = ", ".join(f"arg_min({c}, line_no) AS {c}" for c in loads.AUDITED_COLUMNS)
    pick_old = ", ".join(f"o.{c} AS o_{c}" for c in loads.AUDITED_COLUMNS)
    pick_new = ", ".join(f"n.{c} AS n_{c}" for c in loads.AUDITED_COLUMNS)
    return f"""
WITH pairs AS (
  SELECT * FROM (
    SELECT file_name, file_id AS new_file_id,
      lag(file_id) OVER (PARTITION BY file_name ORDER BY loaded_at, file_id) AS old_file_id
    FROM season_files) WHERE old_file_id IS NOT NULL
),
firsts AS (
  SELECT file_id, home_team, away_team, date, {firsts}
  FROM match_rows WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND date IS NOT NULL
  GROUP BY file_id, home_team, away_team, date
),
both_loads AS (
  SELECT p.file_name, p.old_file_id, p.new_file_id, n.home_team, n.away_team, n.date, {pick_old}, {pick_new}
  FROM pairs p JOIN firsts n ON n.file_id = p.new_file_id
  JOIN firsts o ON o.file_id = p.old_file_id AND o.home_team = n.home_team AND o.away_team = n.away_team
    AND o.date = n.date
),
diffs AS (
  {unpivot}
)
SELECT * FROM diffs WHERE old_value IS DISTINCT FROM new_value
"""


CORRECTION_AUDIT_SQL = _audit_sql()


def out_of_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load, lines that arrive after a line with a later match date."""
    return loads.out_of_order_lines(read_raw(spark, base_dir).match_rows)


OUT_OF_ORDER_LINES_SQL = r"""
WITH dated AS (
  SELECT DISTINCT file_id, line_no, CAST(CASE
      WHEN regexp_full_match(date, '\d\d/\d\d/\d\d\d\d') THEN try_strptime(date, '%d/%m/%Y')
      WHEN regexp_full_match(date, '\d\d\d\d-\d\d-\d\d') THEN try_strptime(date, '%Y-%m-%d')
      WHEN regexp_full_match(date, '\d\d/\d\d/\d\d') THEN try_strptime(
        substr(date, 1, 6) || (CASE WHEN CAST(substr(date, 7, 2) AS INTEGER) >= 50 THEN '19' ELSE '20' END)
        || substr(date, 7, 2), '%d/%m/%Y') END AS DATE) AS d
  FROM match_rows
),
flagged AS (
  SELECT file_id, d, max(d) OVER (PARTITION BY file_id ORDER BY line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM dated WHERE d IS NOT NULL
)
SELECT file_id, count(*) AS dated_lines, count(*) FILTER (WHERE before > d) AS late_lines,
  CAST(coalesce(max(CASE WHEN before > d THEN date_diff('day', d, before) END), 0) AS INTEGER) AS max_days_back
FROM flagged GROUP BY file_id
"""


DUPLICATE_KEYS = ("div", "season", "match_date", "home_team", "away_team")


def duplicate_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches listed more than once among the current loads, and whether the copies agree."""
    raw = read_raw(spark, base_dir)
    staged = staged_matches(raw.match_rows, raw.season_files)
    rest = [c for c in STAGED_COLUMNS if c not in ("file_id", "line_no", *DUPLICATE_KEYS)]
    missing = [F.col(c).isNull() for c in rest]
    # 128 bits stand for the other columns, which are far too wide to be moved.
    keyed = staged.where(F.col("match_date").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()).select(
        *DUPLICATE_KEYS, *[F.xxhash64(F.lit(i), *rest, *missing).alias(f"h{i}") for i in (0, 1)])
    return (keyed.groupBy(*DUPLICATE_KEYS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 ((F.min("h0") == F.max("h0")) & (F.min("h1") == F.max("h1"))).alias("identical"))
            .where(F.col("copies") > 1))


def _duplicates_sql() -> str:
    rest = [c for c in STAGED_COLUMNS if c not in ("file_id", "line_no")]
    return with_ctes(STAGED_CTES, f"""
SELECT div, season, match_date, home_team, away_team, count(*) AS copies,
  count(DISTINCT ({", ".join(rest)})) = 1 AS identical
FROM staged WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY div, season, match_date, home_team, away_team HAVING count(*) > 1""")


DUPLICATE_MATCHES_SQL = _duplicates_sql()

# Staged columns whose coverage the missing-data report follows.
COVERAGE_COLUMNS = ("match_date", "home_goals", "away_goals", "result", "home_shots", "away_shots",
                    "home_shots_on_target", "away_shots_on_target", "avg_close_home_odds",
                    "avg_close_away_odds")


def missing_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of missing values per staged column, division and season."""
    raw = read_raw(spark, base_dir)
    staged = staged_matches(raw.match_rows, raw.season_files, ("div", "season", *COVERAGE_COLUMNS))
    counted = staged.groupBy("div", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in COVERAGE_COLUMNS])
    stacked = counted.select("div", "season", "rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in COVERAGE_COLUMNS])))
    return stacked.select("div", "season", "column_name", "rows", "missing",
                          (F.col("missing") / F.col("rows")).alias("missing_share"))


def _missing_sql() -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT div, season, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS missing "
        f"FROM staged GROUP BY div, season" for c in COVERAGE_COLUMNS)
    return with_ctes(STAGED_CTES, f""",
per_column AS (
  {unions}
)
SELECT div, season, column_name, rows, missing, CAST(missing AS DOUBLE) / rows AS missing_share FROM per_column""")


MISSING_DATA_REPORT_SQL = _missing_sql()


def publish_staged_view(spark: SparkSession, base_dir: str, name: str = "staged_matches") -> DataFrame:
    """Publish the staged layer as a view for SQL users and later jobs of the session."""
    raw = read_raw(spark, base_dir)
    return publish_view(staged_matches(raw.match_rows, raw.season_files), name)
