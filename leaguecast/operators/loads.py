"""Audits of the loads themselves: headers, row counts, types, corrections and order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguecast.functions.casts import parse_match_date, season_code, season_from_code
from leaguecast.functions.names import clean_header_name, raw_column_name
from leaguecast.operators.ordered import ordered_blocks
from leaguecast.operators.staging import is_blank

# Text shapes the loader's type detection recognises.
INTEGER_TEXT = r"^-?\d+$"
DECIMAL_TEXT = r"^(-?(\d+\.?\d*|\.\d+)|NaN)$"
DATE_TEXT = r"^(\d\d/\d\d/\d\d|\d\d/\d\d/\d\d\d\d|\d\d\d\d-\d\d-\d\d)$"
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# Raw columns whose changes between loads of a file are audited.
AUDITED_COLUMNS = ("fthg", "ftag", "ftr", "avgch", "avgcd", "avgca")


def derive_seasons(season_files: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Season of every load from its file name, beside the season its rows carry.

    ``given_season`` is the rows' season when they hold exactly one distinct
    non-NULL value; ``conflict`` flags a given season that disagrees.
    """
    code = season_code(F.col("file_name"))
    files = season_files.select("file_id", "file_name", code.alias("season_code"),
                                season_from_code(code).alias("season"))
    given = (match_rows.groupBy("file_id")
             .agg(F.min("season").alias("lo"), F.max("season").alias("hi"))
             .select("file_id", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("given_season")))
    out = files.join(given, "file_id", "left")
    conflict = F.col("given_season").isNotNull() & ~F.col("given_season").eqNullSafe(F.col("season"))
    return out.withColumn("conflict", conflict)


def header_positions(season_files: DataFrame) -> DataFrame:
    """One row per load and header entry: position from 1 and the raw name."""
    return season_files.select("file_id", "div", "file_name",
                               F.posexplode("header").alias("pos", "raw_name")) \
        .withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")


def sanitize_headers(season_files: DataFrame) -> DataFrame:
    """Distinct legal lower-case names for each load's header; a name in use gets the first free of _2, _3 and so on."""
    def add(names: Column, base: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), F.size(names) + 2), lambda i: F.concat(base, F.lit("_"), i.cast("string")))
        free = F.filter(F.concat(F.array(base), numbered), lambda n: ~F.array_contains(names, n))
        return F.array_append(names, free[0])

    clean = F.aggregate(F.transform("header", clean_header_name), F.array().cast("array<string>"), add)
    entries = season_files.select("file_id", F.posexplode(F.arrays_zip(F.col("header").alias("raw_name"), clean.alias("clean_name"))))
    return entries.select("file_id", (F.col("pos") + 1).cast("int").alias("position"), "col.raw_name", "col.clean_name")


def reconcile_loads(season_files: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Rows loaded per load against the lines the file declared.

    Lines are counted per (file_id, line_no) first, so copies of a line combine
    on each executor before the shuffle.
    """
    per_line = match_rows.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.max(is_blank().cast("int")).alias("blank"))
    per_load = per_line.groupBy("file_id").agg(
        F.sum("copies").alias("loaded_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.when(F.col("blank") == 1, F.col("copies")).otherwise(0)).alias("blank_rows"))
    out = season_files.select("file_id", "file_name", "declared_rows").join(per_load, "file_id", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("loaded_rows", "distinct_lines", "blank_rows")}
    out = out.withColumns(counts).withColumn("duplicate_rows", F.col("loaded_rows") - F.col("distinct_lines"))
    status = (F.when((F.col("distinct_lines") == F.col("declared_rows")) & (F.col("duplicate_rows") == 0), "ok")
              .when(F.col("distinct_lines") == F.col("declared_rows"), "duplicated")
              .otherwise("mismatch"))
    return out.withColumn("status", status).select(
        "file_id", "file_name", "declared_rows", "loaded_rows", "distinct_lines", "duplicate_rows",
        "blank_rows", "status")


def header_drift(season_files: DataFrame) -> DataFrame:
    """Per division and raw column: first and last season listing it, files with and without."""
    seasons = season_files.select("file_id", "div", season_from_code(season_code(F.col("file_name"))).alias("season"),
                                  F.explode(F.array_distinct("header")).alias("raw_name"))
    per_name = seasons.groupBy("div", "raw_name").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("files_with"))
    files = season_files.groupBy("div").agg(F.count(F.lit(1)).alias("files"))
    return per_name.join(files, "div").select(
        "div", "raw_name", "first_season", "last_season", "files_with",
        (F.col("files") - F.col("files_with")).alias("files_without"))


def value_columns(match_rows: DataFrame) -> list[str]:
    return [c for c in match_rows.columns if c not in ("file_id", "line_no")]


def infer_column_types(season_files: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Type the loader would detect for each header column of each load, from its text.

    One aggregation per load counts, for every column at once, the values present
    and those of each shape; the small per-load result is then unpivoted.
    """
    cols = value_columns(match_rows)
    aggs = []
    for c in cols:
        v = F.col(c)
        aggs += [F.count(v).alias(f"{c}__n"),
                 F.count_if(v.rlike(INTEGER_TEXT)).alias(f"{c}__int"),
                 F.count_if(v.rlike(DECIMAL_TEXT)).alias(f"{c}__dec"),
                 F.count_if(v.rlike(DATE_TEXT)).alias(f"{c}__date")]
    per_load = match_rows.groupBy("file_id").agg(*aggs)
    stacked = per_load.select("file_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__int").alias("ints"),
                 F.col(f"{c}__dec").alias("decs"), F.col(f"{c}__date").alias("dates"))
        for c in cols])).alias("s")).select("file_id", "s.*")
    mapping = F.create_map(*[x for name in ("HomeTeam", "AwayTeam", "AS") for x in (F.lit(name), F.lit(raw_column_name(name)))])
    headers = header_positions(season_files).select(
        "file_id", "raw_name",
        F.coalesce(F.element_at(mapping, F.col("raw_name")), F.lower("raw_name")).alias("column")).distinct()
    joined = headers.join(stacked, ["file_id", "column"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    detected = (F.when(n == 0, "null")
                .when(F.col("ints") == n, "bigint")
                .when(F.col("decs") == n, "double")
                .when(F.col("dates") == n, "date")
                .otherwise("string"))
    return joined.select("file_id", "raw_name", detected.alias("detected"), n.cast("long").alias("non_null"))


def quarantine_reason(valid_date: Column) -> Column:
    """The first problem of a current-load row that makes it unfit for standings, or NULL."""
    home, away = F.col("home_team"), F.col("away_team")
    ftr = F.trim(F.col("ftr"))
    goals_ok = F.col("fthg").rlike(r"^\d+$") & F.col("ftag").rlike(r"^\d+$")
    hg, ag = F.col("fthg").try_cast("long"), F.col("ftag").try_cast("long")
    implied_result = F.when(hg > ag, "H").when(hg < ag, "A").otherwise("D")
    return (F.when(is_blank(), "blank")
            .when(home.isNull() | away.isNull(), "no_team")
            .when(home == away, "same_team")
            .when(valid_date.isNull(), "bad_date")
            .when(~F.coalesce(ftr.isin("H", "D", "A"), F.lit(False)), "no_result")
            .when(~F.coalesce(goals_ok, F.lit(False)), "bad_goals")
            .when(ftr != implied_result, "result_mismatch")
            .when(F.col("as_").isNotNull() & ~F.col("as_").rlike(NUMERIC_TEXT), "bad_shots"))


def split_quarantine(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reason, rows fit for staging)."""
    flagged = current.withColumn("reason", quarantine_reason(parse_match_date(F.col("date"))))
    return flagged.where(F.col("reason").isNotNull()), flagged.where(F.col("reason").isNull()).drop("reason")


def successive_loads(season_files: DataFrame) -> DataFrame:
    """Each load that has an earlier load of its file name, with the one just before it.

    Loads are numbered in load order by range blocks and then paired by an
    equi-join, so no task holds every load of one file name.
    """
    blocks = ordered_blocks(season_files.select("file_name", "file_id", "loaded_at"), ("file_name",),
                            [F.col("loaded_at").asc(), F.col("file_id").asc()])
    numbered = blocks.rows.select("file_name", "file_id", blocks.position().alias("load_no"))
    before = numbered.select("file_name", F.col("file_id").alias("old_file_id"),
                             (F.col("load_no") + 1).alias("load_no"))
    return (numbered.join(before, ["file_name", "load_no"])
            .select("file_name", F.col("file_id").alias("new_file_id"), "old_file_id"))


def identical_reloads(season_files: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Whether each reload holds the same lines, with the same text, as the load before it.

    Lines are hashed where they are read, copies of a line are dropped, and a load
    is known by its number of lines and 128 bits over their hashes. NULL and empty
    text differ.
    """
    text = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in value_columns(match_rows)]
    lines = match_rows.select("file_id", "line_no", *[
        F.xxhash64(F.lit(i), "line_no", *text).alias(f"h{i}") for i in (0, 1)]).distinct()
    content = lines.groupBy("file_id").agg(F.struct(
        F.count(F.lit(1)).alias("lines"), F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1")).alias("content"))
    pairs = successive_loads(season_files)
    new = content.select(F.col("file_id").alias("new_file_id"), F.col("content").alias("new"))
    old = content.select(F.col("file_id").alias("old_file_id"), F.col("content").alias("old"))
    return pairs.join(new, "new_file_id", "left").join(old, "old_file_id", "left").select(
        F.col("new_file_id").alias("file_id"), "file_name", F.col("old_file_id").alias("previous_file_id"),
        F.col("new").eqNullSafe(F.col("old")).alias("same_content"))


def correction_audit(season_files: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Audited values that changed between consecutive loads of the same file."""
    pairs = successive_loads(season_files)
    match = ("home_team", "away_team", "date")
    first_line = (match_rows.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
                                   & F.col("date").isNotNull())
                  .groupBy("file_id", *match)
                  .agg(F.min(F.struct("line_no", *AUDITED_COLUMNS)).alias("v")))
    new = first_line.select(F.col("file_id").alias("new_file_id"), *match, F.col("v").alias("new"))
    old = first_line.select(F.col("file_id").alias("old_file_id"), *match, F.col("v").alias("old"))
    both = pairs.join(new, "new_file_id").join(old, ["old_file_id", *match])
    diffs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"),
                               F.col(f"new.{c}").alias("new_value")) for c in AUDITED_COLUMNS])
    return (both.select("file_name", "old_file_id", "new_file_id", *match, F.inline(diffs))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def out_of_order_lines(match_rows: DataFrame) -> DataFrame:
    """Per load: dated lines, lines after a line with a later date, and the largest gap back.

    The latest earlier date of each line is a running maximum over the load's
    lines, split by ranges of line numbers, so one very large file is spread over
    many tasks.
    """
    dated = (match_rows.select("file_id", "line_no", parse_match_date(F.col("date")).alias("d"))
             .where(F.col("d").isNotNull()).distinct())
    blocks = ordered_blocks(dated, ("file_id",), [F.col("line_no").asc()], maxes=("d",))
    latest_before = blocks.max_before("d")
    flagged = blocks.rows.select("file_id", F.when(latest_before > F.col("d"),
                                                   F.datediff(latest_before, F.col("d"))).alias("back"))
    return flagged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("dated_lines"),
        F.count("back").alias("late_lines"),
        F.coalesce(F.max("back"), F.lit(0)).cast("int").alias("max_days_back"))
