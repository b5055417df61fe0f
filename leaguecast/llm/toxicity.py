"""Toxicity scores for whole texts, read through a noisy-channel decoder.

Disguised words are restored first (see ``deobfuscation``). The restored text is
cut into character grams, and a small set of cue grams, those that mark toxic
documents in labelled text, is learned from document counts. A logistic model
on how strong and how frequent a text's cues are gives the score.

The decoder's character model counts the characters of all documents, and the
cues and the logistic model come from every labelled document given. The logistic
model is fitted on one half with cues counted in the other, so it sees them at
their worth on new text; scoring then uses the cues of both halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguecast.llm.byte_text import text_chunks
from leaguecast.llm.deobfuscation import CODES, Decoder, trigram_counts
from leaguecast.operators.ordered import checkpointed
from leaguecast.session import table_path
from leaguecast.sources.sinks import new_version

GRAM_BYTES = (5, 8)
SLOTS = 1 << 21
MAX_CUES = 5_000
#: A cue must stand in so many toxic training documents, and beat clean ones by this log ratio.
MIN_CUE_DOCS, MIN_CUE_WEIGHT = 4, 2.0
#: Labelled identifiers are marked in a table of so many bits, to leave other texts out of the join with labels.
MARKS = 1 << 26
THRESHOLD = 0.3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) < 123)), np.arange(256), 32).astype(np.uint8)


def gram_slots(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each gram length: (text number, hash slot) of every gram; runs of other characters are one space."""
    plain = _PLAIN[data]
    kept = np.ones(len(plain), bool)
    kept[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
    sizes = np.concatenate([[0], np.cumsum(kept)])
    plain, offsets = plain[kept].astype(np.uint64), sizes[offsets]
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for length in GRAM_BYTES:
        n = len(plain) - length + 1
        if n <= 0:
            continue
        code = np.full(n, length, np.uint64)
        for i in range(length):
            code = (code << np.uint64(8)) | plain[i:i + n]
        slot = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 21)).astype(np.int32)
        whole = owner[:n] == owner[length - 1:]
        yield owner[:n][whole], slot[whole]


@dataclass
class ToxicityModel:
    """The decoder's character counts, the cues' weights by slot, and the logistic model."""

    characters: np.ndarray
    cue_slots: np.ndarray
    cue_weights: np.ndarray
    coefficients: np.ndarray

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def features(self, column: pa.Array) -> np.ndarray:
        """One row per text: 1, the strongest cue, the total weight of cues and their weight per 1000 bytes (logs)."""
        if not hasattr(self, "_decoder"):
            self._decoder = Decoder(self.characters)
            self._weight = np.zeros(SLOTS, np.float32)
            self._weight[self.cue_slots] = self.cue_weights
        rows = []
        for first, last, data, offsets in text_chunks(column):
            data, offsets = self._decoder.restore(_LOWER[data], offsets)
            top, total = np.zeros(last - first), np.zeros(last - first)
            for owner, slot in gram_slots(data, offsets):
                weight = self._weight[slot]
                hit = np.flatnonzero(weight)
                np.maximum.at(top, owner[hit], weight[hit])
                total += np.bincount(owner[hit], weight[hit], last - first)
            share = 1000 * total / np.maximum(np.diff(offsets), 200)
            rows.append(np.stack([np.ones(last - first), top, np.log1p(total), np.log1p(share)], axis=1))
        return np.concatenate(rows) if rows else np.zeros((0, 4))

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(column) @ self.coefficients, -30, 30)))


def _logistic(features: DataFrame, share: float, clean: int, toxic: int) -> np.ndarray:
    """Coefficients of a lightly regularised logistic regression; classes weigh as their ``share`` of all labels asks."""
    rows = clean + toxic
    weight = F.when(F.col("toxic") == 1, share * rows / toxic).otherwise((1 - share) * rows / clean)
    inputs = VectorAssembler(inputCols=["top", "total", "density"], outputCol="features").transform(
        features.select("top", "total", "density", F.col("toxic").cast("double").alias("label"), weight.alias("weight")))
    model = LogisticRegression(weightCol="weight", regParam=0.1 / rows, standardization=False, maxIter=100, tol=1e-9).fit(inputs)
    return np.array([model.intercept, *model.coefficients])


def _cues(counted: DataFrame, clean: str, toxic: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of the grams that best tell toxic documents, by the counts in two columns."""
    size = counted.where(F.col("key") == SLOTS).first()
    n_clean, n_toxic = (size[clean], size[toxic]) if size else (0, 0)
    weight = F.log((F.col(toxic) + 0.5) / (n_toxic + 1.0)) - F.log((F.col(clean) + 0.5) / (n_clean + 1.0))
    cues = counted.where((F.col("key") >= 0) & (F.col("key") < SLOTS) & (F.col(toxic) >= MIN_CUE_DOCS)).select(
        "key", weight.alias("weight"), toxic).where(F.col("weight") >= MIN_CUE_WEIGHT).orderBy(
        F.desc(F.col("weight") * F.sqrt(toxic)), "key").limit(MAX_CUES).collect()
    return np.array([r["key"] for r in cues], np.int64), np.array([r["weight"] for r in cues], np.float32)


def _character_counts(docs: DataFrame) -> np.ndarray:
    """Trigram counts of all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters = np.zeros(CODES ** 3, np.int64)
        for batch in batches:
            for _, _, data, _ in text_chunks(batch.column(0)):
                characters += trigram_counts(_LOWER[data])
        found = np.flatnonzero(characters)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(characters[found])], ["key", "n"])

    characters = np.zeros(CODES ** 3)
    for r in docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect():
        characters[r["key"]] = r["n"]
    return characters


def _with_labels(docs: DataFrame, usable: DataFrame) -> DataFrame:
    """``text, toxic, half`` of every labelled document, written once for the passes over it."""
    mark = F.xxhash64("doc_id").bitwiseAND(F.lit(MARKS - 1))
    marks = usable.select(mark.alias("mark")).groupBy(F.shiftright("mark", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits"))
    likely = docs.withColumn("mark", mark).withColumn("word", F.shiftright("mark", 6)).join(F.broadcast(marks), "word").where(
        F.expr("bit_get(bits, cast(mark & 63 as int)) = 1")).select("doc_id", "text")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")
    folder = table_path(docs.sparkSession, f"toxicity_training/{new_version()}")
    likely.join(usable, "doc_id").select("text", "toxic", half.alias("half")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _gram_counts(labelled: DataFrame) -> DataFrame:
    """In how many documents every gram stands: ``key, clean0, toxic0`` in half 0 and ``clean1, toxic1`` in both; key ``SLOTS`` counts documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By half and class; the last slot is the number of documents.
        seen, last = np.zeros((2, 2, SLOTS + 1), np.int32), np.zeros(SLOTS, np.int32)
        for batch in batches:
            toxic, half = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            np.add.at(seen, (half, toxic, SLOTS), 1)
            for first, stop, data, offsets in text_chunks(batch.column(0)):
                for owner, slot in gram_slots(_LOWER[data], offsets):
                    edges = np.searchsorted(owner, np.arange(stop - first + 1))
                    for text, (start, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist()), first):
                        grams, at = slot[start:end], np.arange(end - start, dtype=np.int32)
                        last[grams] = at
                        # Every gram of the text once: where it stands last.
                        seen[half[text], toxic[text]][grams[last[grams] == at]] += 1
        used = np.flatnonzero(seen.any(axis=(0, 1)))
        columns = [used, *(seen[0, :, used].T), *(seen.sum(axis=0)[:, used])]
        for at in range(0, len(used), 100_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[at:at + 100_000].astype(np.int64)) for c in columns], ["key", "clean0", "toxic0", "clean1", "toxic1"])

    # A task's counts are as large for few texts as for many, so there is one task a core.
    tasks = max(8, labelled.sparkSession.sparkContext.defaultParallelism)
    return checkpointed(labelled.coalesce(tasks).mapInArrow(
        count, "key long, clean0 long, toxic0 long, clean1 long, toxic1 long").groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("clean0", "toxic0", "clean1", "toxic1")]))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Fit the model on all labelled documents for which ``learn_from`` (on ``labels``) holds.

    Labels other than 0 and 1 are left out. Without both classes every text
    scores the share of toxic labels, or 0 without labels.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    usable = labels.where(learn_from & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).distinct()
    sizes = {r[0]: r[1] for r in usable.groupBy("toxic").count().collect()}
    labelled = _with_labels(docs, usable)
    counted = _gram_counts(labelled)
    model = ToxicityModel(_character_counts(docs), *_cues(counted, "clean0", "toxic0"), np.zeros(4))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(batch.column(0))
            yield pa.RecordBatch.from_arrays([*[pa.array(c) for c in x.T[1:]], batch.column(1)], ["top", "total", "density", "toxic"])

    features = checkpointed(labelled.where("half = 1").select("text", "toxic").mapInArrow(
        describe, "top double, total double, density double, toxic int"))
    found = {r[0]: r[1] for r in features.groupBy("toxic").count().collect()}
    total = sum(sizes.values())
    share = sizes.get(1, 0) / total if total else 0.0
    if len(found) == 2:
        model.coefficients = _logistic(features, share, found[0], found[1])
    else:
        model.coefficients[0] = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
    return ToxicityModel(model.characters, *_cues(counted, "clean1", "toxic1"), model.coefficients)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id, score, predicted`` (1 from ``threshold`` on).

    NULL and empty texts get the score of a text without cues. Repeated rows are
    scored alike; an empty table gives no rows; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["doc_id", "score"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
