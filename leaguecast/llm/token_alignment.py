"""Aligning the tokens of two tokenizers, and counting which tokens stand for each other.

A byte-level BPE (A) and a SentencePiece BPE (B) split the same bytes. Wherever a
token of A and one of B end at the same byte, the text is cut into groups, and
the two tokens are linked. The first pass over the documents counts the links of
every pair of token ids; the second aligns the documents again and looks up how
common each of its links is.

Neither tokenizer joins a space to what stands before it, so every stretch from
one space to the next is aligned on its own, once for all its occurrences in a
chunk of text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.llm.byte_text import text_chunks
from leaguecast.llm.pair_table import BLOCKS_AT_ONCE, PairCounts, count_keys
from leaguecast.operators.ordered import checkpointed

#: Texts are read in chunks of about this size; larger ones repeat more words.
CHUNK_BYTES = 1 << 23
#: A task hands on its counts once it holds this many pairs.
HELD_PAIRS = 1 << 20

#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, and the byte.

    Printable Latin-1 characters stand for themselves, other bytes for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary())


class ByteLevel:
    """A byte-level BPE read from a tokenizer's JSON; special tokens in a text are plain text."""

    def __init__(self, file: bytes) -> None:
        import tiktoken
        spec = json.loads(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        split = spec.get("pre_tokenizer") or {}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if split.get("type") != "ByteLevel" or spec.get("normalizer") or merged != sorted(merged):
            raise ValueError("not a plain byte-level BPE whose token ids follow its merges")
        special = {t["content"] for t in spec.get("added_tokens", [])}
        byte = byte_characters()
        tokens = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in tokens.items():
            self.bytes[i] = token
        self._encode = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={}).encode_ordinary

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(t) for t in texts]


class Pieces:
    """A SentencePiece model, for stretches of text that begin with a space."""

    def __init__(self, file: bytes) -> None:
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        n = self._model.vocab_size()
        pieces = [self._model.id_to_piece(i) for i in range(n)]
        self.bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
        # A model adds a space only where a text begins: a letter before the stretch takes it.
        self._ahead = len(self._model.encode("x"))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [t[self._ahead:] for t in self._model.encode(["x" + t for t in texts], num_threads=1)]


def stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the texts' stretches: each text's start and each space after a character that is no white space."""
    before, lead = np.zeros_like(data), np.zeros_like(data)
    before[1:], lead[2:] = data[:-1], data[:-2]
    # Characters of two bytes from U+00C0 on hold no white space; others outside ASCII might.
    solid = ((before > 32) & (before < 127)) | ((before > 127) & (lead >= 0xC3) & (lead < 0xE0))
    first = (data == 32) & solid
    first[offsets[:-1]] = True
    return np.flatnonzero(first)


@dataclass
class Aligned:
    """Different stretches of a chunk, and what is known of each (the last row stands for a text without tokens)."""

    codes: np.ndarray        # stretch of every place in the chunk
    texts: np.ndarray        # first place of every text
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    link_owner: np.ndarray   # stretch of every link
    links: np.ndarray        # id of A times the size of B's vocabulary, plus id of B
    groups: pa.Array         # "a1,a2|b1;" for every group


class Aligner:
    """Both tokenizers, ready to align chunks of texts."""

    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        self.a, self.b = ByteLevel(a_file), Pieces(b_file)
        self.b_size = len(self.b.bytes)
        self._bytes = [_strings(t.bytes) for t in (self.a, self.b)]
        self._lengths = [np.array([len(x) for x in t.bytes]) for t in (self.a, self.b)]
        ends = [("," , "|"), (",", ";")]
        self._written = pa.array([f"{i}{end}" for t, two in zip((self.a, self.b), ends)
                                  for i in range(len(t.bytes)) for end in two], pa.large_string())

    def _tokens(self, which: int, texts: list[str], data: np.ndarray, sizes: np.ndarray):
        """Token ids, the stretch of each, and which stretches they spell out exactly."""
        found = (self.a, self.b)[which].encode(texts)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(texts)), counts)
        spelled = np.bincount(owner, self._lengths[which][ids], len(texts)).astype(np.int64)
        exact = spelled == sizes
        joined = self._bytes[which].take(pa.array(ids[exact[owner]])).buffers()[2]
        in_text = np.repeat(np.arange(len(texts)), sizes)
        kept = exact[in_text]
        differs = data[kept] != np.frombuffer(joined or b"", np.uint8)[:int(kept.sum())]
        exact[in_text[kept][differs]] = False
        return ids, owner, exact

    def align(self, data: np.ndarray, offsets: np.ndarray) -> Aligned:
        """Align texts that each begin with the space added to them; a text of only that space has no tokens."""
        starts = stretches(data, offsets)
        texts = np.searchsorted(starts, offsets[:-1])
        bounds = np.append(starts, len(data)).astype(np.int64)
        places = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        encoded = places.dictionary_encode()
        codes, words = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        n = len(words)
        at = np.frombuffer(words.buffers()[1], np.int64, n + 1)
        sizes, spelled = np.diff(at), np.frombuffer(words.buffers()[2], np.uint8)[at[0]:at[-1]]
        written = words.to_pylist()
        a, a_owner, a_exact = self._tokens(0, written, spelled, sizes)
        b, b_owner, b_exact = self._tokens(1, written, spelled, sizes)
        exact = a_exact & b_exact
        a, a_owner, b, b_owner = a[exact[a_owner]], a_owner[exact[a_owner]], b[exact[b_owner]], b_owner[exact[b_owner]]
        # Without the inexact stretches both sides spell the same bytes, so ends can be compared directly.
        a_end, b_end = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        ends = np.zeros((2, int(a_end[-1]) + 1 if len(a) else 1), bool)
        ends[0, a_end], ends[1, b_end] = True, True
        a_last, b_last = ends[1, a_end], ends[0, b_end]
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_before = np.concatenate([[0], np.cumsum(np.bincount(a_group))])
        b_before = np.concatenate([[0], np.cumsum(np.bincount(b_group))])
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_before[a_group]] = 2 * a + a_last
        order[np.arange(len(b)) + a_before[b_group + 1]] = 2 * (len(self.a.bytes) + b) + b_last
        n_a, n_b = np.bincount(a_owner, minlength=n + 1), np.bincount(b_owner, minlength=n + 1)
        tokens = self._written.take(pa.array(order))
        token_at = np.frombuffer(tokens.buffers()[1], np.int64, len(order) + 1)
        group_at = np.ascontiguousarray(token_at[np.concatenate([[0], np.cumsum(n_a + n_b)])])
        groups = pa.Array.from_buffers(pa.large_string(), n + 1, [None, pa.py_buffer(group_at), tokens.buffers()[2]])
        # A text with a stretch that either side spells differently has no tokens, nor has an empty one.
        bad = np.logical_or.reduceat(~exact[codes], texts) | (np.diff(offsets) == 1)
        codes[np.repeat(bad, np.diff(np.append(texts, len(codes))))] = n
        return Aligned(codes, texts, n_a, n_b, np.bincount(a_owner[a_last], minlength=n + 1), a_owner[a_last],
                       a[a_last] * self.b_size + b[b_last], groups)


def _chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Chunks of texts with a space before each."""
    texts = column.cast(pa.large_string()).fill_null("")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    return text_chunks(pc.binary_join_element_wise(space, texts, nothing), CHUNK_BYTES)


def _per_text(found: Aligned, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values[found.codes], found.texts).astype(np.int64)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                 blocks_at_once: int = BLOCKS_AT_ONCE) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``a_path`` is a byte-level BPE's JSON and ``b_path`` a SentencePiece model; the
    driver reads both and tasks get their content. ``groups`` holds the ids of A and
    B between common token ends, as ``a1,a2|b1;a3|b2,b3``. A link's count is how
    often the corpus links its two ids; ``count_sum`` adds up a document's counts,
    and ``n_best`` counts links that no link of the same id of B exceeds.

    NULL and empty texts, and texts that either side cannot spell byte for byte, have
    no tokens: zeros and ''. Texts of any length are read whole. Repeated rows each
    count and each give a row; an empty table gives no rows; identifiers may be NULL
    and other columns are ignored. Counts of more pairs than a task should hold are
    looked up in several passes.
    """
    spark = docs.sparkSession
    files = [open(path, "rb").read() for path in (a_path, b_path)]
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = Aligner(*files), [np.zeros((2, 0), np.int64)]

        def summed() -> np.ndarray:
            keys, n = np.concatenate(held, axis=1)
            keys, slot = np.unique(keys, return_inverse=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, slot, n)
            return np.stack([keys, total])

        for batch in batches:
            for _, _, data, offsets in _chunks(batch.column(0)):
                found = aligner.align(data, offsets)
                times = np.bincount(found.codes, minlength=len(found.n_a))[found.link_owner]
                held = [*held, np.stack([found.links, times])[:, times > 0]]
                held = [summed()]
                if held[0].shape[1] > HELD_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], ["key", "n"])
                    held = [held[0][:, :0]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], ["key", "n"])

    blocks, n_blocks = count_keys(source.select("text").mapInArrow(count, "key long, n long"), blocks_at_once=blocks_at_once)
    b_size = Aligner(*files).b_size

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(b_size, np.int64)
        for batch in batches:
            for keys, counts in zip(batch.column(0), batch.column(1)):
                np.maximum.at(most, np.frombuffer(keys.as_buffer(), np.int64) % b_size, np.frombuffer(counts.as_buffer(), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(most)), pa.array(most[most > 0])], ["b", "n"])

    # One row per id of B.
    top = blocks.select("keys", "counts").mapInArrow(highest, "b long, n long").groupBy("b").agg(F.max("n").alias("n")).toArrow()
    most = np.zeros(b_size, np.int64)
    most[top["b"].to_numpy()] = top["n"].to_numpy()

    sums, counted = ["n_best", "count_sum"], ["n_a", "n_b", "n_groups", "n_links"]
    id_type = dict(source.dtypes)["doc_id"]
    rows = source.select("doc_id", "text", *[F.lit(0).cast("long").alias(c) for c in sums])
    firsts = range(0, max(n_blocks, 1), blocks_at_once)
    for first in firsts:
        is_last = first == firsts[-1]
        held = blocks.where(F.col("block").between(first, first + blocks_at_once - 1)).toArrow()
        table = spark.sparkContext.broadcast(PairCounts(held, n_blocks) if held.num_rows else None)

        def look_up(batches: Iterator[pa.RecordBatch], table=table, is_last=is_last) -> Iterator[pa.RecordBatch]:
            aligner = Aligner(*files)
            for batch in batches:
                for start, stop, data, offsets in _chunks(batch.column(1)):
                    found = aligner.align(data, offsets)
                    n, common = len(found.n_a), np.zeros(len(found.links), np.int64)
                    if table.value is not None:
                        slots = table.value.slots(found.links)
                        common = np.where(slots >= 0, table.value.counts[slots], 0)
                    best = (common > 0) & (common == most[found.links % aligner.b_size])
                    total = np.zeros(n, np.int64)
                    np.add.at(total, found.link_owner, common)
                    new = [_per_text(found, np.bincount(found.link_owner[best], minlength=n)), _per_text(found, total)]
                    some = batch.slice(start, stop - start)
                    columns = [some.column(0), *[pa.array(some.column(2 + i).to_numpy() + v) for i, v in enumerate(new)]]
                    if is_last:
                        parts = found.groups.take(pa.array(found.codes))
                        at = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1)
                        at = np.ascontiguousarray(at[np.append(found.texts, len(parts))])
                        whole = pa.Array.from_buffers(pa.large_string(), stop - start, [None, pa.py_buffer(at), parts.buffers()[2]])
                        links = np.bincount(found.link_owner, minlength=n)
                        columns += [*[pa.array(_per_text(found, v)) for v in (found.n_a, found.n_b, found.n_groups, links)],
                                    pc.utf8_rtrim(whole, ";").cast(pa.string())]
                        names = ["doc_id", *sums, *counted, "groups"]
                    else:
                        columns, names = [columns[0], some.column(1), *columns[1:]], ["doc_id", "text", *sums]
                    yield pa.RecordBatch.from_arrays(columns, names)

        longs = lambda names: ", ".join(f"{c} long" for c in names)
        if is_last:
            rows = rows.mapInArrow(look_up, f"doc_id {id_type}, {longs([*sums, *counted])}, groups string")
        else:
            rows = checkpointed(rows.mapInArrow(look_up, f"doc_id {id_type}, text string, {longs(sums)}"))
    return rows.select("doc_id", *counted, *sums, "groups")
