"""Removing every passage of 100 bytes or more that already stands earlier in the corpus.

Prefix doubling finds repeats by sorting (rank, position) pairs, where a rank
names the bytes that start at a position, and by doubling their length for the
positions that still share a rank. Sorting all positions would move many times
the input, so ranks start at sampled positions: in every 100-byte string the
32-byte gram with the smallest hash is its anchor, and equal strings have equal
anchors at equal offsets.

1. Spark sorts anchors by the rank of their 32 bytes. Anchors of unique rank are
   done: no string around them repeats. Where all strings around an anchor equal
   those of an earlier one, they are repeats as a whole.
2. The others are ranked again by 66 bytes, to the left and to the right.
3. Positions still sharing a rank are ranked by their full 100 bytes, sorted
   again, and all but the first of each rank are repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.llm.byte_text import SliceHasher, sliding_minimum, text_chunks
from leaguecast.operators.ordered import checkpointed, ordered_blocks

MATCH_BYTES = 100
GRAM_BYTES = 32
#: Bytes of the second rank on either side: together they cover every string around an anchor.
HALF_BYTES = (MATCH_BYTES + GRAM_BYTES) // 2

ANCHOR_COLUMNS = ["gram", "around", "doc_id", "first", "shape"]
#: Bits kept of each second rank; too few only cause needless comparisons later.
RANK_BITS = 12
_LOW = np.uint64((1 << 32) - 1)
#: Low bits that are zero in the rank of every anchor that is still open.
_SPARE = (1 << 16) - 1


def anchors(data: np.ndarray, offsets: np.ndarray, hasher: SliceHasher) -> dict[str, np.ndarray]:
    """The anchors of a run of texts, each with the string starts that it stands for.

    ``shape`` packs the number of starts less one, the anchor's distance from
    the first start, and ``RANK_BITS`` each of its left and right second rank.
    """
    hasher.load(data)
    grams = hasher.windows(GRAM_BYTES)
    lowest = sliding_minimum((grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), MATCH_BYTES - GRAM_BYTES + 1)
    if not len(lowest):
        return {c: np.zeros(0, np.int64) for c in [*ANCHOR_COLUMNS[:2], "text", *ANCHOR_COLUMNS[3:]]}
    anchor = (lowest & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:len(anchor)] == text[MATCH_BYTES - 1:]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:len(anchor)] != text[:len(anchor) - 1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[whole[first]], last[whole[first]]
    at = anchor[first]
    stop = last + MATCH_BYTES
    left, right = at + GRAM_BYTES - HALF_BYTES, at + HALF_BYTES
    left_rank = np.where(left >= first, hasher.hashes(np.maximum(left, first), at + GRAM_BYTES) >> np.uint64(64 - RANK_BITS), 0)
    right_rank = np.where(right <= stop, hasher.hashes(at, np.minimum(right, stop)) >> np.uint64(64 - RANK_BITS), 0)
    starts, before = (last - first).astype(np.uint64), (at - first).astype(np.uint64)
    shape = starts | before << np.uint64(7) | left_rank.astype(np.uint64) << np.uint64(14) | right_rank.astype(np.uint64) << np.uint64(14 + RANK_BITS)
    around = hasher.hashes(first, stop) + before * np.uint64(0x9E3779B97F4A7C15)
    return {"gram": grams[at].view(np.int64) & ~_SPARE, "around": around.view(np.int64), "text": text[first],
            "first": first - offsets[text[first]], "shape": shape.view(np.int64)}


def settle_copies(found: dict[str, np.ndarray]) -> None:
    """Mark anchors that repeat an earlier one of the same batch, so they no longer meet under one rank.

    A marked anchor's rank is a small number that deals it to any task.
    """
    order = np.lexsort((found["first"], found["doc_id"], found["around"], found["gram"]))
    gram, around = found["gram"][order], found["around"][order]
    copies = order[1:][(gram[1:] == gram[:-1]) & (around[1:] == around[:-1])]
    found["gram"][copies] = 1 + copies % _SPARE
    found["around"][copies] = 0
    found["shape"][copies] &= 127


def _shared(*keys: np.ndarray) -> np.ndarray:
    """Whether each row's keys occur in another row too."""
    order = np.lexsort(keys)
    same = np.ones(len(order) - 1, bool)
    for k in keys:
        same &= k[order][1:] == k[order][:-1]
    found = np.zeros(len(order), bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return found


def compare_anchors(gram: np.ndarray, around: np.ndarray, first: np.ndarray, shape: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split sorted anchors into repeats and starts to rank again: (row, first start, last start, is a repeat)."""
    repeat = gram & _SPARE > 0
    repeat[1:] |= (gram[1:] == gram[:-1]) & (around[1:] == around[:-1])
    bits = shape.view(np.uint64)
    starts, before = (bits & np.uint64(127)).astype(np.int64), (bits >> np.uint64(7) & np.uint64(127)).astype(np.int64)
    last = first + starts
    rows, begin, end, known = [np.flatnonzero(repeat)], [first[repeat]], [last[repeat]], [np.ones(repeat.sum(), bool)]
    own = np.flatnonzero(~repeat)
    if len(own) > 1:
        own = own[_shared(gram[own])]
    else:
        own = own[:0]
    if len(own):
        # Strings that start more than this far before the anchor hold its left half, all others its right half.
        turn = first[own] + before[own] - (HALF_BYTES - GRAM_BYTES)
        for shift, low, high in ((14, first[own], np.minimum(turn, last[own])), (14 + RANK_BITS, np.maximum(turn + 1, first[own]), last[own])):
            rank = bits[own] >> np.uint64(shift) & np.uint64((1 << RANK_BITS) - 1)
            again = _shared(gram[own], rank) & (low <= high)
            rows.append(own[again])
            begin.append(low[again])
            end.append(high[again])
            known.append(np.zeros(again.sum(), bool))
    return tuple(np.concatenate(x) for x in (rows, begin, end, known))


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that rows with equal first columns stay together."""
    def merged(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pa.Table.from_batches(parts).combine_chunks().to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1], "left"))
        if held and (cut or held[-1].column(0)[-1].as_py() != key[0]):
            yield from merged([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield from merged(held)


def _compressed(docs: DataFrame) -> DataFrame:
    """Documents with their text compressed, as it is shuffled once and read twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = [pack((t.as_py() or "").encode()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return docs.mapInArrow(run, "doc_id long, packed binary")


def _unpacked(column: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(t.as_py()) for t in column], pa.large_binary())


def _joined(docs: DataFrame, lists: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Bring each document's lists to its text and run ``run`` on the batches."""
    return docs.join(lists.hint("shuffle_hash"), "doc_id", "left").mapInArrow(run, schema)


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, last) of packed spans in a list column."""
    column = column.cast(pa.large_list(pa.int64()))
    sizes = np.array([0 if n is None else n for n in column.value_lengths().to_pylist()], np.int64)
    packed = column.flatten().to_numpy()
    return np.repeat(np.arange(len(column)), sizes), packed >> 31, packed & ((1 << 31) - 1)


def _packed(first: str, last: str) -> Column:
    return F.shiftleft(F.col(first), 31) + F.col(last)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes).

    Texts are UTF-8 bytes; NULL is empty. A byte is removed if it lies in a
    100-byte string that also starts earlier: in a document with a smaller
    integer identifier, or earlier in the same one. Strings are judged on the
    input, not on what is left, and never cross documents. Cuts can part a
    character, so what remains is binary. Rows that share an identifier are separate
    documents, one after the other in any order, and rows without one come after all
    others: one copy of a passage stays. An empty table gives no rows; other columns
    are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = source.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null")
    if shared.isEmpty():
        return _cut_repeats(source)
    # Places in the order of identifiers tell such rows apart.
    rows = checkpointed(source.withColumn("row", F.monotonically_increasing_id()))
    order = [F.col("doc_id").asc_nulls_last(), F.col("row").asc()]
    blocks = ordered_blocks(rows.select("doc_id", "row"), (), order)
    places = checkpointed(blocks.rows.select("doc_id", "row", blocks.position().cast("long").alias("place")))
    found = _cut_repeats(rows.join(places.select("row", "place"), "row").select(F.col("place").alias("doc_id"), "text"))
    return found.withColumnRenamed("doc_id", "place").join(places.select("place", "doc_id"), "place").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def _cut_repeats(source: DataFrame) -> DataFrame:
    """``remove_repeats`` of (doc_id, text) with identifiers that are unique and not NULL."""
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SliceHasher()
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), []
            for start, _, data, offsets in text_chunks(batch.column(1)):
                parts.append(anchors(data, offsets, hasher))
                parts[-1]["doc_id"] = ids[start + parts[-1]["text"]]
            if parts:
                found = {c: np.concatenate([p[c] for p in parts]) for c in ANCHOR_COLUMNS}
                settle_copies(found)
                yield pa.RecordBatch.from_arrays([pa.array(found[c], pa.int64()) for c in ANCHOR_COLUMNS], ANCHOR_COLUMNS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_group(batches):
            gram, around, ids, first, shape = (c.to_numpy() for c in batch.columns)
            row, begin, end, known = compare_anchors(gram, around, first, shape)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row], begin, end, known)], ["doc_id", "first", "last", "known"])

    pairs = source.mapInArrow(find_anchors, ", ".join(f"{c} long" for c in ANCHOR_COLUMNS))
    compared = pairs.repartition("gram").sortWithinPartitions("gram", "around", "doc_id", "first").mapInArrow(
        compare, "doc_id long, first long, last long, known boolean")
    spans = compared.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("known"), _packed("first", "last"))).alias("repeats"),
        F.collect_list(F.when(~F.col("known"), _packed("first", "last"))).alias("open"))

    def rank_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SliceHasher()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            owner, first, last = _spans(batch.column(batch.schema.get_field_index("open")))
            for start, stop, data, offsets in text_chunks(_unpacked(batch.column(1))):
                low, high = np.searchsorted(owner, [start, stop])
                if low == high:
                    continue
                size = last[low:high] - first[low:high] + 1
                text = np.repeat(owner[low:high], size)
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[low:high], size)
                hasher.load(data)
                begin = at + offsets[text - start]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hasher.hashes(begin, begin + MATCH_BYTES).view(np.int64)), pa.array(ids[text]), pa.array(at)],
                    ["whole", "doc_id", "at"])

    def all_but_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if batch.num_rows:
                whole = batch.column(0).to_numpy()
                repeat = np.append(whole[0] == before, whole[1:] == whole[:-1])
                before = whole[-1]
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(repeat)) for c in batch.columns[1:]], ["doc_id", "at"])

    packed = _compressed(source)
    ranked = _joined(packed, spans, rank_whole, "whole long, doc_id long, at long")
    later = ranked.repartition("whole").sortWithinPartitions("whole", "doc_id", "at").mapInArrow(
        all_but_first, "doc_id long, at long").groupBy("doc_id").agg(F.collect_list(_packed("at", "at")).alias("later"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            found = [np.concatenate(x) for x in zip(_spans(column["repeats"]), _spans(column["later"]))]
            order = np.argsort(found[0], kind="stable")
            owner, first, last = (x[order] for x in found)
            edges = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            rows = []
            for i, text in enumerate(_unpacked(column["packed"])):
                data = text.as_py()
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, first[edges[i]:edges[i + 1]], 1)
                np.add.at(change, last[edges[i]:edges[i + 1]] + MATCH_BYTES, -1)
                gone = np.cumsum(change)[:-1] > 0
                if gone.any():
                    starts = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    rows.append((len(data), int(gone.sum()), starts, np.frombuffer(data, np.uint8)[~gone].tobytes()))
                else:
                    rows.append((len(data), 0, 0, data))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [column["doc_id"], *[pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    lists = spans.select("doc_id", "repeats").join(later, "doc_id", "full")
    return _joined(packed, lists, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

