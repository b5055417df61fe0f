"""Language identification with one character model per language.

Each language gets an interpolated Kneser-Ney model of four-character sequences,
stored as sorted arrays of sequence codes beside their probabilities. A text
takes the language whose model gives it the lowest cross-entropy per character.
Texts that even the best model finds stranger than nearly all of its training
texts are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.operators.ordered import checkpointed

ORDER = 4
CODE_BITS = 6
#: Training documents read per language, about; chosen by a hash of their identifier.
SAMPLE_PER_LANGUAGE = 2_000
#: Share of training texts that a language's rejection limit lets through.
ACCEPTED = 0.995
UNKNOWN = "und"
_CHUNK = 1 << 20


def _character_codes() -> np.ndarray:
    """Code of every character of the basic plane: 0 for other than letters, a to z apart, the rest shared."""
    codes = np.zeros(1 << 16, np.uint8)
    for c in range(1 << 16):
        if chr(c).isalpha():
            codes[c] = c - 96 if 97 <= c <= 122 else 27 + c % 37
    return codes


def sequences(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every character with the three before it, and where each text's begin (plus the end).

    Characters between words count once.
    """
    pad = " " * (ORDER - 1)
    lowered = [pad + t.lower() for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    single = np.where(points < len(codes), codes[np.minimum(points, len(codes) - 1)], 27 + points % 37).astype(np.int32)
    full = single.copy()
    for back in range(1, ORDER):
        full[back:] |= single[:-back] << (CODE_BITS * back)
    kept = single > 0
    kept[1:] |= single[:-1] > 0
    ends = np.cumsum([len(t) for t in lowered])
    counted = np.concatenate([[0], np.cumsum(kept)])
    return full[kept], np.concatenate([[0], counted[ends]])


def _find(table: np.ndarray, values: np.ndarray, keys: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], missing)


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Per order, shortest first: sequences, their discounted shares, contexts and their back-off weights."""
    levels = []
    for order in range(ORDER, 0, -1):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, where = np.unique(codes >> CODE_BITS, return_inverse=True)
        total = np.bincount(where, counts)
        levels.append((codes, np.maximum(counts - discount, 0) / total[where], contexts, discount * np.bincount(where) / total))
        # A shorter sequence counts by how many characters it follows, not by how often it occurs.
        codes, counts = np.unique(codes & ((1 << CODE_BITS * (order - 1)) - 1), return_counts=True)
    return levels[::-1]


@dataclass
class LanguageModels:
    """Kneser-Ney tables of all languages and their rejection limits in nats per character."""

    languages: list[str]
    tables: list[list[tuple[np.ndarray, ...]]]
    limits: np.ndarray
    _slot: np.ndarray | None = field(default=None, repr=False)
    _costs: np.ndarray | None = field(default=None, repr=False)

    def _probability_costs(self, codes: np.ndarray) -> np.ndarray:
        """-log of each sequence's last character given the others, one row per language."""
        rows = []
        for levels in self.tables:
            p = np.full(len(codes), 1.0 / (1 << CODE_BITS))
            for order, (known, share, contexts, backoff) in enumerate(levels, 1):
                own = codes & ((1 << CODE_BITS * order) - 1)
                p = _find(known, share, own, 0.0) + _find(contexts, backoff, own >> CODE_BITS, 1.0) * p
            rows.append(-np.log(p))
        return np.array(rows, np.float32)

    def entropies(self, texts: list[str], codes: np.ndarray) -> np.ndarray:
        """Cross-entropy per character: one row per text, one column per language."""
        if self._slot is None:
            self._slot = np.full(1 << (CODE_BITS * ORDER), -1, np.int32)
            self._costs = np.zeros((len(self.languages), 0), np.float32)
        full, edges = sequences(texts, codes)
        slots = self._slot[full]
        if len(new := np.unique(full[slots < 0])):
            self._slot[new] = np.arange(len(new)) + self._costs.shape[1]
            self._costs = np.concatenate([self._costs, self._probability_costs(new)], axis=1)
            slots = self._slot[full]
        columns = []
        for costs in self._costs:
            sums = np.concatenate([[0.0], np.cumsum(costs[slots], dtype=np.float64)])
            columns.append((sums[edges[1:]] - sums[edges[:-1]]) / np.maximum(np.diff(edges), 1))
        return np.stack(columns, axis=1)


def _runs(texts: list[str]) -> Iterator[list[str]]:
    """Texts in runs of bounded total length (or one longer text)."""
    run, held = [], 0
    for text in texts:
        if run and held + len(text) > _CHUNK:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run


def train(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels:
    """Fit a model per non-NULL language on documents for which ``learn_from`` holds."""
    labelled = docs.where(learn_from & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = labelled.groupBy(F.col(lang_col).alias("size_lang")).count()
    lot = F.shiftrightunsigned(F.xxhash64(id_col), 11) / F.lit(float(1 << 53))
    # One row per language, as many as there are models to hold; a shuffle would deal whole texts by language.
    sample = checkpointed(labelled.join(F.broadcast(sizes), F.col(lang_col) == F.col("size_lang")).where(
        lot * F.col("count") < sample_per_language).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    codes = _character_codes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                for run in _runs(texts):
                    found, n = np.unique(sequences(run, codes)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(n)], ["lang", "code", "n"])

    counted = sample.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    table = counted.toPandas().sort_values(["lang", "code"])
    languages = sorted(table["lang"].unique())
    tables = []
    for lang in languages:
        own = table[table["lang"] == lang]
        tables.append(kneser_ney(own["code"].to_numpy(), own["n"].to_numpy()))
    models = LanguageModels(languages, tables, np.full(len(languages), np.inf))
    if languages:
        limits = classify(sample.withColumn("doc_id", F.lit(0)), models).groupBy("lang_pred").agg(
            F.percentile_approx("entropy", F.lit(ACCEPTED)).alias("limit")).collect()
        known = {r["lang_pred"]: r["limit"] for r in limits}
        models = LanguageModels(languages, tables, np.array([known.get(x, np.inf) for x in languages]))
    return models


def classify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, entropy, rejected``.

    ``score`` is the chosen language's share of the odds per four characters. NULL texts,
    texts without a letter, and all texts when no language was learned are
    "und" with score 0. Ties go to the first language by name. Repeated rows are
    classified alike; an empty table gives no rows; other columns are ignored.
    """
    codes = _character_codes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, costs, rejected = [], [], [], []
            for texts in _runs([t or "" for t in batch.column(1).to_pylist()]):
                lettered = batch.column(2).slice(len(names), len(texts)).to_numpy(zero_copy_only=False)
                if not models.languages:
                    lettered = np.zeros(len(texts), bool)
                entropy = models.entropies(texts, codes) if models.languages else np.zeros((len(texts), 1))
                best = entropy.argmin(axis=1)
                low = entropy[np.arange(len(texts)), best]
                odds = np.exp(ORDER * (low[:, None] - entropy)).sum(axis=1)
                names += [models.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                scores.append(np.where(lettered, 1 / odds, 0.0))
                costs.append(low)
                rejected.append(~lettered | (low > (models.limits[best] if models.languages else 0)))
            if names:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.string()), *[pa.array(np.concatenate(x)) for x in (scores, costs, rejected)]],
                    ["doc_id", "lang_pred", "score", "entropy", "rejected"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                         F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, lang_pred string, score double, "
                                  "entropy double, rejected boolean")
