"""Benchmark decontamination by winnowing: find every shared run of ten words.

Documents and benchmark items are read as sequences of lower-cased words. The
fingerprint of ten consecutive words is the smallest hash of the five-word grams
in them, so ten words that a document shares with an item have the same
fingerprint on both sides. Items of fewer than ten words are one window each,
with a hash of all their words as its fingerprint.

The benchmark's fingerprints are marked in a bitmap of fixed size. A document's
window whose fingerprint is marked becomes a candidate, and candidates are joined
to the items' windows on fingerprint and on a hash of all words. A benchmark of
any size goes through shuffles; only the bitmap goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.llm.byte_text import SliceHasher, mixed, sliding_minimum, text_chunks
from leaguecast.operators.ordered import checkpointed

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: The bitmap of fingerprints has 2 ** 27 bits, 16 MB.
BITMAP_POWER = 27

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[:48] = _IN_WORD[58:97] = _IN_WORD[123:128] = False
_GRAM_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_WINDOW_FACTOR = np.uint64(0xA0761D6478BD642F)


def word_hashes(data: np.ndarray, offsets: np.ndarray, hasher: SliceHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of a run of texts, and each text's first word position (plus the end)."""
    data = _LOWER[data]
    inside = _IN_WORD[data]
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    before[edges] = False
    after[edges - 1] = False
    starts, stops = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hasher.load(data)
    return hasher.hashes(starts, stops), np.searchsorted(starts, offsets)


def hashes_at(words: np.ndarray, at: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """A hash of the ``length`` consecutive words from each position in ``at``."""
    total = np.zeros(len(at), np.uint64)
    for i in range(length):
        total = total * factor + words[at + i]
    return mixed(total)


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of every window of ``length`` words, by the position of its first word."""
    gram = GRAM_WORDS if length == WINDOW_WORDS else length
    grams = hashes_at(words, np.arange(max(len(words) - gram + 1, 0)), gram, _GRAM_FACTOR)
    return sliding_minimum(grams, length - gram + 1)


def marked(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether each fingerprint's bit is set."""
    slot = prints >> np.uint64(64 - BITMAP_POWER)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _windows(words: np.ndarray, firsts: np.ndarray, length: int, chosen: np.ndarray,
             bitmap: np.ndarray | None = None) -> tuple[np.ndarray, list[pa.Array]]:
    """Windows of the ``chosen`` texts: text numbers, and columns start, length, print and hash.

    With a bitmap, only windows with a marked fingerprint.
    """
    prints = fingerprints(words, length)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    kept = (text[:len(prints)] == text[length - 1:]) & chosen[text[:len(prints)]]
    if bitmap is not None:
        kept &= marked(bitmap, prints)
    at = np.flatnonzero(kept)
    return text[at], [pa.array(at - firsts[text[at]], pa.int64()), pa.array(np.full(len(at), length), pa.int32()),
                      pa.array(prints[at].view(np.int64)), pa.array(hashes_at(words, at, length, _WINDOW_FACTOR).view(np.int64))]


WINDOW_COLUMNS = ["start", "length", "print", "hash"]
WINDOW_TYPE = "start long, length int, print long, hash long"


def item_windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Rows ``length, print, hash, item_ids``: every different window and the items that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SliceHasher()
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column(1)):
                words, firsts = word_hashes(data, offsets, hasher)
                lengths = np.minimum(np.diff(firsts), WINDOW_WORDS)
                for length in np.unique(lengths[lengths > 0]).tolist():
                    text, columns = _windows(words, firsts, length, lengths == length)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + text)), *columns], ["item_id", *WINDOW_COLUMNS])

    items = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item_id"), F.col(text_col).cast("string").alias("text"))
    return items.mapInArrow(run, f"item_id string, {WINDOW_TYPE}").groupBy("length", "print", "hash").agg(
        F.collect_set("item_id").alias("item_ids"))


def fingerprint_bitmap(windows: DataFrame) -> np.ndarray:
    """A bit for every fingerprint; at most 2 ** 21 rows of two numbers reach the driver."""
    slot = F.shiftrightunsigned("print", 64 - BITMAP_POWER)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    rows = windows.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_POWER - 6), np.uint64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def _covered(spans: Column) -> Column:
    """Words covered by spans (start, stop) in order of start; overlaps count once."""
    start = F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda seen, new: F.struct(
        F.greatest(seen["stop"], new["stop"]).alias("stop"),
        (seen["n"] + F.greatest(F.lit(0), new["stop"] - F.greatest(seen["stop"], new["start"]))).alias("n")), lambda seen: seen["n"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, item_ids``.

    ``n_hit`` counts the document's words inside any window it shares with an
    item; ``item_ids`` lists those items, sorted as text. A window is ten
    consecutive words of an item, or all words of a shorter one. NULL text has
    no words; items without words or identifier name nothing. Repeated items
    count once; repeated documents each give a row; either table may be empty.
    Other columns are ignored.
    """
    windows = checkpointed(item_windows(benchmark, item_col, item_text_col))
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(fingerprint_bitmap(windows))
    columns = ["row", "doc_id", "n_words", *WINDOW_COLUMNS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SliceHasher()
        for batch in batches:
            rows, ids = batch.column(0), batch.column(1)
            for first, last, data, offsets in text_chunks(batch.column(2)):
                words, firsts = word_hashes(data, offsets, hasher)
                n = last - first
                # One row for the document itself, then one for each candidate.
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(first, n), ids.slice(first, n), pa.array(np.diff(firsts), pa.int64()),
                     pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], columns)
                for length in lengths:
                    text, found = _windows(words, firsts, length, np.ones(n, bool), bitmap.value)
                    if len(text):
                        yield pa.RecordBatch.from_arrays(
                            [rows.take(pa.array(first + text)), pa.nulls(len(text), ids.type), pa.nulls(len(text), pa.int64()),
                             *found], columns)

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                         F.col(text_col).cast("string").alias("text"))
    read = checkpointed(source.mapInArrow(run, f"row long, doc_id {dict(source.dtypes)['doc_id']}, n_words long, {WINDOW_TYPE}"))
    shared = read.where(F.col("start").isNotNull()).select("row", *WINDOW_COLUMNS).join(windows, ["length", "print", "hash"])
    span = F.struct("start", (F.col("start") + F.col("length")).alias("stop"))
    hits = shared.groupBy("row").agg(
        _covered(F.array_sort(F.collect_set(span))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    return read.where(F.col("start").isNull()).select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
