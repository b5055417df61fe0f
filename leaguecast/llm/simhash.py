"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are compared through the generalised pigeonhole principle. The 64
bits are parted into groups of correlated bits, and every group gets its own
threshold, some higher, some "ignored", so that two fingerprints within the
distance must agree within the threshold in at least one group. Dynamic
programming picks the thresholds with the lowest estimated number of probes and
candidates. The bits outside a group are parted again: they too differ in no
more than the distance, so at least one of distance plus one parts is equal.
Probing finds the fingerprints that share a group value and such a part with
another one, which few do by chance at any size; only those are verified.

Verification never lists pairs: two fingerprints are within ``d`` bits exactly
when some bit string lies within ``d // 2`` bits of one and ``d - d // 2`` of
the other. Each candidate is filed under the strings around it, and the few
fingerprints filed together are linked to the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.llm.components import connected_components
from leaguecast.operators.ordered import checkpointed

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints read to lay out the bit groups; the layout changes speed, never results.
LAYOUT_SAMPLE = 4000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text's word shingles, as a signed integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    last = max(len(words) - shingle_words + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:last].tolist(), stops[-last:].tolist())], np.uint64)
    # Adding bytes that hold one bit each keeps the votes of eight bits in one 64-bit word.
    votes = np.zeros(BITS, np.int64)
    ones = np.uint64(0x0101010101010101)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & ones
        for block in range(0, last, 255):
            total = np.add.reduce(lanes[block:block + 255])
            votes[bit::8] += np.frombuffer(total.tobytes(), np.uint8)
    return int(np.packbits(votes * 2 > last, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``doc_id, fingerprint`` (a signed 64-bit integer), one row per row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, fingerprint long")


def correlated_groups(sample: np.ndarray, count: int) -> list[list[int]]:
    """Part the bit positions into ``count`` equal groups, each grown around bits that vary together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(scale, scale)
    free, groups = list(range(BITS)), []
    for left in range(count, 0, -1):
        group = [free.pop(0)]
        while len(group) < -(-(len(free) + len(group)) // left):
            best = max(free, key=lambda b: alike[b, group].sum())
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def best_thresholds(costs: list[list[float]], max_distance: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost, by dynamic programming over the groups.

    ``costs[g][t + 1]`` is the cost of threshold ``t`` in group ``g``; -1 ignores
    a group. The thresholds plus one must add up to more than ``max_distance``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, max_distance + 1):
                key = min(total + t + 1, max_distance + 1)
                option = (cost + group[t + 1], [*chosen, t])
                grown[key] = min(grown.get(key, option), option)
        best = grown
    return best[max_distance + 1]


def layout(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[int, int]]:
    """Bit masks and thresholds of the groups to probe, chosen on estimated probe and candidate counts."""
    options = []
    ball, parts = sum(comb(BITS, i) for i in range(max_distance // 2 + 1)), max_distance + 1
    for count in range(1, max_distance + 3):
        masks = [sum(1 << b for b in g) for g in correlated_groups(sample, count)]
        costs = []
        for mask in masks:
            own = sample & np.uint64(mask)
            apart = np.concatenate([np.bitwise_count(own[i:i + 500, None] ^ own[None, :]).ravel()
                                    for i in range(0, len(own), 500)])
            width, row = mask.bit_count(), [0.0]
            for t in range(max_distance + 1):
                near = max((apart <= t).sum() - len(own), 0.5) / max(len(own) ** 2, 1)
                by_chance = near * total * parts / 2 ** ((BITS - width) / parts)
                row.append(total * (parts * sum(comb(width, i) for i in range(t + 1)) + ball * min(1.0, by_chance)))
            costs.append(row)
        cost, thresholds = best_thresholds(costs, max_distance)
        options.append((cost, [(m, t) for m, t in zip(masks, thresholds) if t >= 0]))
    return min(options)[1]


def _flips(radius: int, mask: int) -> list[tuple[int, int]]:
    """All ways to flip at most ``radius`` bits of ``mask``: (signed bit pattern, number of bits)."""
    bits = [b for b in range(BITS) if mask >> b & 1]
    patterns = [(sum(1 << b for b in c), n) for n in range(radius + 1) for c in combinations(bits, n)]
    return [(p - (1 << BITS) if p >> (BITS - 1) else p, n) for p, n in patterns]


def _around(value: Column, radius: int, mask: int = (1 << BITS) - 1) -> Column:
    """Array of ``struct<at, bits>``: every string within ``radius`` flips of ``value``."""
    flips = F.array(*[F.struct(F.lit(p).cast("long").alias("flip"), F.lit(n).alias("bits")) for p, n in _flips(radius, mask)])
    return F.transform(flips, lambda f: F.struct(value.bitwiseXOR(f["flip"]).alias("at"), f["bits"].alias("bits")))


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def candidates(classes: DataFrame, groups: list[tuple[int, int]], max_distance: int) -> DataFrame:
    """Fingerprints that agree with another one in some group, within its threshold, and in a part of the rest."""
    found, key = [], ["at", "part", "rest"]
    for mask, threshold in groups:
        outside = [b for b in range(BITS) if not mask >> b & 1]
        parts = [sum(1 << b for b in outside[i::max_distance + 1]) for i in range(max_distance + 1)]
        rest = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("rest"))
                         for i, m in enumerate(parts)])
        probes = classes.select("fingerprint", F.explode(_around(
            F.col("fingerprint").bitwiseAND(_signed(mask)), threshold, mask)).alias("p")).select(
            "fingerprint", F.col("p.at").alias("at"), (F.col("p.bits") == 0).alias("own"), F.inline(rest))
        shared = probes.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.bool_or("own").alias("met")).where(
            (F.col("n") > 1) & F.col("met")).select(*key)
        found.append(probes.join(shared, key, "left_semi").select("fingerprint"))
    return reduce(DataFrame.union, found).distinct()


def links(found: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``a, b`` that connect exactly the fingerprints within ``max_distance`` bits of each other."""
    inner = max_distance // 2
    around = found.select("fingerprint", F.explode(_around(F.col("fingerprint"), max_distance - inner)).alias("p"))
    # At most as many fingerprints meet at one string as there are strings around it.
    met = around.groupBy("p.at").agg(
        F.min(F.when(F.col("p.bits") <= inner, F.col("fingerprint"))).alias("hub"),
        F.collect_set("fingerprint").alias("near"))
    return met.where(F.col("hub").isNotNull() & (F.size("near") > 1)).select(
        F.explode("near").alias("a"), F.col("hub").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest identifier that can be reached through
    fingerprints that differ in at most ``max_distance`` bits. NULL text and text
    without words have fingerprint zero and link like any other. Repeated rows
    are copies; a text shorter than a shingle is one shingle; an empty table
    gives no rows; other columns are ignored.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    total = classes.count()
    rows = classes.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(LAYOUT_SAMPLE).collect()
    if total < 2:
        merged = classes.select("fingerprint", F.col("first_id").alias("component_id"))
    else:
        sample = np.array([r[0] for r in rows], np.int64).view(np.uint64)
        edges = links(candidates(classes, layout(sample, total, max_distance), max_distance), max_distance)
        grouped = classes.join(connected_components(edges).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        grouped = checkpointed(grouped.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
        smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
        merged = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(merged, "fingerprint").select("doc_id", "fingerprint", "component_id")
