"""Training text from logged conversations, without the snapshots a log leaves behind.

A chat log often stores a conversation again after every turn. Such a snapshot
equals the first turns of a longer conversation. Every turn gets a rolling hash
of its conversation up to there; a conversation whose last hash is also an
inner hash of another one is a snapshot and is dropped by an anti-join. What is
left is rendered with role markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.operators.ordered import ordered_blocks

#: Turns per rendered row; a longer conversation continues in further parts.
PART_TURNS = 64


def turn_prefixes(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """Every turn with its place in its conversation (``turns``, from 1) and the hash of the conversation up to there.

    Turns are taken in order of number (NULL first); those of one number in an
    order that only depends on their role and text. A repeated row counts once.
    Turns without a conversation identifier form one conversation.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).cast("string").alias("role"),
                        F.col(text_col).cast("string").alias("text")).distinct()
    content = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("turn", "role", "text")]
    # Sums of 40-bit hashes stay exact for the first eight million turns.
    hashed = rows.withColumns({f"h{i}": F.pmod(F.xxhash64(*content, F.lit(i)), F.lit(1 << 40)) for i in (0, 1)})
    blocks = ordered_blocks(hashed, ["conv_id"], [F.col("turn"), F.col("h0"), F.col("h1")], sums=["h0", "h1"])
    return blocks.rows.select("conv_id", "role", "text", blocks.position().alias("turns"), blocks.group_rows().alias("all_turns"),
                              blocks.running_sum("h0").alias("a"), blocks.running_sum("h1").alias("b"))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Column ``conv_id``: conversations of ``turn_prefixes`` that are not the beginning of a longer one.

    Of equal conversations the one with the smallest identifier stays.
    """
    key = ["turns", "a", "b"]
    whole = prefixes.where("turns = all_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.where("turns < all_turns").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id")


def render(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """Rows ``conv_id, part, n_turns, text`` of the maximal conversations in chat markup.

    Every turn becomes ``<|role|>``, a line break, its text and ``<|end|>``.
    Markers inside a text are broken up with a space, so they cannot pass for
    turns. A missing role is "unknown" and a NULL text is empty. Each part holds
    the next ``part_turns`` turns, so no row grows with its conversation, whatever
    its turns are numbered. An empty table gives no rows; other columns are ignored.
    """
    prefixes = turn_prefixes(turns, id_col, turn_col, role_col, text_col)
    kept = maximal_conversations(prefixes).select(F.col("conv_id").alias("kept_id"))
    plain = F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit("<|"), F.lit("< |"))
    role = F.replace(F.coalesce(F.col("role"), F.lit("unknown")), F.lit("|"), F.lit(""))
    lines = prefixes.select("conv_id", F.floor((F.col("turns") - 1) / part_turns).alias("part"), "turns",
                            F.concat(F.lit("<|"), role, F.lit("|>\n"), plain, F.lit("<|end|>")).alias("line"))
    ordered = F.array_sort(F.collect_list(F.struct("turns", "line")))
    return lines.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi").groupBy("conv_id", "part").agg(
        ordered.alias("turns")).select("conv_id", "part", F.size("turns").alias("n_turns"),
                                       F.array_join(F.col("turns.line"), "\n").alias("text"))
