"""Token alignment against both tokenizers run on whole texts, and the hashed counts behind it."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from leaguecast.llm.pair_table import PairCounts, PerfectHash, build_levels, count_keys
from leaguecast.llm.token_alignment import align_tokens, byte_characters
from tests.llm.test_text_jobs import by_id, made_up_texts

FOLDER = os.environ["TOKENIZER_DIR"]
A_PATH, B_PATH = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

#: Made up for the test: odd white space, marks, special tokens as text, and a sign that side B reads as a space.
ODD = ["two  spaces and an end ", " ", "  x", "tab\t and\n new\n\n  lines", "nbsp  x　 y  z", "don't we'll",
       "<|endoftext|> <s> </s> <unk>", "a▁b c", "́ ́e é", "你好 世界 \U0001f600 ①", "ﬁne", "x" * 3000, "nul \0 x",
       "a\u0085 b", "café été жз ж"]


def brute(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH)
    a.encode_special_tokens = True
    byte = byte_characters()
    groups, links = {}, {}
    for i, text in texts.items():
        groups[i], links[i] = [], []
        if not text:
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(byte[c] for c in a.id_to_token(t)) for t in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        ends_a, ends_b = [list(accumulate(map(len, x))) for x in (bytes_a, bytes_b)]
        at = (0, 0)
        for end in sorted(set(ends_a) & set(ends_b)):
            to = ends_a.index(end, at[0]) + 1, ends_b.index(end, at[1]) + 1
            groups[i].append((ids_a[at[0]:to[0]], ids_b[at[1]:to[1]]))
            links[i].append((ids_a[to[0] - 1], ids_b[to[1] - 1]))
            at = to
    return groups, links


@pytest.mark.parametrize("blocks_at_once", [64, 1])
def test_alignment_equals_whole_text_tokenisation(spark, monkeypatch, blocks_at_once):
    from leaguecast.llm import token_alignment
    monkeypatch.setattr(token_alignment, "count_keys",
                        lambda partial, **kw: count_keys(partial, block_keys=20, **kw))
    texts = dict(enumerate([*made_up_texts(n=25), *ODD]))
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in texts.items()],
                                 "doc_id long, text string, n_a int, groups string, key int").repartition(3)
    found = by_id(align_tokens(docs, A_PATH, B_PATH, blocks_at_once=blocks_at_once))
    groups, links = brute(texts)
    count = Counter(link for some in links.values() for link in some)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    assert len(found) == len(texts) and len(count) > 100
    for i in texts:
        r = found[i]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[i])
        assert (r["groups"], r["n_groups"], r["n_links"]) == (written, len(groups[i]), len(links[i])), texts[i]
        assert (r["n_a"], r["n_b"]) == tuple(sum(len(g[side]) for g in groups[i]) for side in (0, 1))
        assert r["count_sum"] == sum(count[x] for x in links[i])
        assert r["n_best"] == sum(count[x] == most[x[1]] for x in links[i])


def test_alignment_of_odd_tables(spark):
    schema = "doc_id string, text string"
    assert align_tokens(spark.createDataFrame([], schema), A_PATH, B_PATH).count() == 0
    rows = align_tokens(spark.createDataFrame([(None, "same"), (None, "same"), ("a", None)], schema), A_PATH, B_PATH).collect()
    assert sorted((r["doc_id"] or "", r["n_links"], r["count_sum"]) for r in rows) == [("", 1, 2), ("", 1, 2), ("a", 0, 0)]
    rows = align_tokens(spark.createDataFrame([("a", None), ("b", "")], schema), A_PATH, B_PATH).collect()
    assert [(r["n_a"], r["count_sum"], r["groups"]) for r in rows] == [(0, 0, "")] * 2


def test_every_key_has_a_slot_of_its_own():
    rng = random.Random(2)
    for n in (1, 2, 63, 5000):
        keys = np.array(rng.sample(range(1 << 40), n), np.int64)
        words, bits = build_levels(keys)
        slots = PerfectHash([words], bits).slots(keys, np.zeros(n, np.int64))
        assert sorted(slots) == list(range(n)) and 64 * sum(words) <= 5 * n + 1500


def test_counts_of_unknown_keys_are_not_made_up(spark):
    rows = [(k % 997 * 7, 1 + k % 3) for k in range(5000)]
    blocks, n = count_keys(spark.createDataFrame(rows, "key long, n long").repartition(7), block_keys=100, blocks_at_once=4)
    table = PairCounts(blocks.toArrow(), n)
    total = Counter()
    for k, c in rows:
        total[k] += c
    asked = np.arange(8000)
    slots = table.slots(asked)
    assert {int(k): int(table.counts[s]) for k, s in zip(asked, slots) if s >= 0} == total
