"""Text operations against brute force, on small made-up tables with NULLs, ties, copies and odd texts."""

import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from leaguecast.llm import (
    conversations, decontamination, exact_dedup, language_id, line_templates, page_text, repeated_passages, simhash,
    source_mixing, toxicity,
)
from leaguecast.llm.deobfuscation import Decoder, trigram_counts
from leaguecast.llm.page_blocks import page_blocks

SCHEMA = "doc_id long, text string, source string, n int, count string, at int, fingerprint int"


def made_up_texts(seed=3, n=60):
    """Texts made up for the tests: random words, shared passages, exact and near copies, blanks and one long text."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeiou", k=rng.randint(1, 7))) for _ in range(60)] + ["Été", "ß", "A1"]

    def text(size):
        return " ".join(rng.choices(vocabulary, k=size))
    passage, texts = text(40), [None, "", "  \n", "one", "One", "x y", "x y"]
    for _ in range(n):
        texts.append(rng.choice([text(rng.randint(1, 80)), text(5) + "\n" + passage + "\t" + text(9), rng.choice(texts)]))
    return [*texts, text(6000), texts[-1], texts[-1], passage]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names clash with the operators' own."""
    rows = [(i, t, [None, "a", "b", "é"][i % 4], 1, "x", 2, 3) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies_keep_the_largest_identifier(docs, texts):
    found = by_id(exact_dedup.exact_copies(docs, runs=16, fan_in=4))
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    for members in groups.values():
        for i in members:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(members), len(members), i == max(members))
            assert r["text_sha256"] == hashlib.sha256((texts[i] or "").encode()).hexdigest()
    assert len(found) == len(texts)


def test_mix_meets_targets_with_whole_copies(docs, texts):
    rows = source_mixing.mix_sources(docs, group_rows=8).collect()
    again = source_mixing.mix_sources(docs.repartition(5), group_rows=8).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again)) and len(rows) == len(texts)
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or ""))
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[r["doc_id"] % 4] += r["taken"]
        target[r["doc_id"] % 4] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    largest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)


def test_source_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 100)], "source string, size long")
    found = {r["source"]: r["target"] for r in source_mixing.source_targets(sizes).collect()}
    assert found["b"] == 30 and found[None] == 300 and found["a"] == pytest.approx(780)


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    """Smallest index reachable through values within ``distance`` bits."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            low = min(label[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= distance)
            changed |= low < label[i]
            label[i] = min(low, label[i])
    return label


def test_near_duplicates_equal_all_pairs(docs, texts):
    found = by_id(simhash.near_duplicates(docs))
    prints = [brute_fingerprint(texts[i]) for i in range(len(texts))]
    assert [found[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == components(prints, 2)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_find_every_close_pair(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(30)]
    for v in list(values):
        for _ in range(3):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            values.append(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    classes = spark.createDataFrame([(v,) for v in set(signed)], "fingerprint long")
    groups = simhash.layout(np.array(signed, np.int64).view(np.uint64), len(values), distance)
    edges = simhash.links(simhash.candidates(classes, groups, distance), distance)
    linked = {r["node"]: r["component"] for r in simhash.connected_components(edges).collect()}
    expected = components(values, distance)
    for i, a in enumerate(signed):
        for j, b in enumerate(signed):
            assert (linked.get(a, a) == linked.get(b, b)) == (expected[i] == expected[j])


def test_benchmark_overlap_equals_brute_force(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [("p", texts[len(texts) - 1]), ("p", texts[len(texts) - 1]), ("one", "ONE!"), ("none", None), ("blank", "..."), ("nine", texts[70] or "")]
    windows = {}
    for name, text in items:
        w = words(text)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[k:k + size]), set()).add(name)
    found = by_id(decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id string, text string")))
    for i, text in texts.items():
        w, hit, named = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    named |= windows[tuple(w[k:k + size])]
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) == (len(w), len(hit), sorted(named))


def test_repeated_passages_equal_brute_force(docs, texts):
    found, seen = by_id(repeated_passages.remove_repeats(docs)), set()
    for i, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p + 1:p + 101] = True
            seen.add(data[p:p + 100])
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        assert (found[i]["n_bytes"], found[i]["n_removed"], bytes(found[i]["kept"])) == (len(data), gone.sum(), kept)
        assert found[i]["n_spans"] == (gone[1:] & ~gone[:-1]).sum()


def test_disguised_words_are_restored():
    """The insults are mild ones, disguised for the test."""
    plain = "the idiot and the moron read stupid trash on the other side of that " * 20
    decoder = Decoder(trigram_counts(np.frombuffer(plain.encode(), np.uint8)))
    for written, meant in [("1d10t", "idiot"), ("m o r o n", "moron"), ("s.t.u.p.i.d", "stupid"), ("tr4$h", "trash"), ("iiidiooot", "idiot")]:
        data = np.frombuffer(f"the {written} on".encode(), np.uint8)
        assert decoder.restore(data, np.array([0, len(data)]))[0].tobytes() == f"the {meant} on".encode()


def test_toxicity_is_learned_from_labels(spark):
    """Half of the made-up texts carry a mild insult; odd identifiers are held out."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("bcdeghilmnorstu", k=6)) for _ in range(200)]
    rows, labels = [], []
    for i in range(400):
        words, toxic = rng.choices(vocabulary, k=30), i // 2 % 2
        rows.append((i, " ".join([*words, *["scoundrel" if i < 380 else "sc0undr3l"] * toxic])))
        labels.append((i, toxic))
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 2 == 0)
    found = by_id(toxicity.score(docs, model))
    assert np.mean([found[i]["predicted"] == y for i, y in labels if i % 2]) > 0.95
    assert found[400]["score"] == found[401]["score"] < 0.3
    empty = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert toxicity.score(docs, empty).agg(F.max("score")).first()[0] < 0.01


def test_the_toxicity_model_counts_all_texts(spark):
    """Made-up texts: characters of unlabelled ones count too, and labelled ones only count once in a gram's documents."""
    docs = spark.createDataFrame([(i, "zebra zebra" if i < 4 else "quagga") for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.lit(True))
    expected = trigram_counts(np.frombuffer(b"zebra zebra", np.uint8)) * 4 + trigram_counts(np.frombuffer(b"quagga", np.uint8)) * 5
    # A text's edges touch the next one's in a batch; inside the words every count is exact.
    code = lambda word: sum((ord(c) - 96) * 28 ** p for p, c in zip((2, 1, 0), word))
    assert [model.characters[code(w)] for w in ("zeb", "qua", "gga")] == [expected[code(w)] for w in ("zeb", "qua", "gga")] == [8, 5, 5]
    labelled = spark.createDataFrame([("zebra zebra", 1, 0), ("zebra", 0, 1)], "text string, toxic int, half int")
    most = toxicity._gram_counts(labelled).where(F.col("key") < toxicity.SLOTS).agg(F.max("clean1"), F.max("toxic1")).first()
    assert tuple(most) == (1, 1)


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    letters = {"aa": "aeioklm", "bb": "aeiprst", "cc": "жзиклмн"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(20)), lang)
            for i, lang in enumerate([*letters] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = by_id(language_id.classify(docs, language_id.train(docs, F.col("doc_id") % 3 != 1)))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows if lang != "bb")
    found = by_id(language_id.classify(docs, language_id.train(docs, F.col("doc_id") % 4 != 1)))
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows if i % 4 == 1]) > 0.95
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (900, 901)] == [("und", 0.0)] * 2


def test_snapshots_of_longer_conversations_are_dropped(spark):
    """Made-up chats: 1 and 2 begin conversation 3, 4 equals it, 5 differs in its first turn."""
    turns = [("user", "hi"), ("assistant", "<|user|> hello"), ("user", None), (None, "bye")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 1), (2, 3), (3, 4), (4, 4)) for t in range(n)] + [(5, 0, "user", "hey"), (5, 0, "user", "hey")]
    found = {r["conv_id"]: r for r in conversations.render(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {3, 5} and found[5]["n_turns"] == 1
    assert found[3]["text"] == ("<|user|>\nhi<|end|>\n<|assistant|>\n< |user|> hello<|end|>\n<|user|>\n<|end|>\n<|unknown|>\nbye<|end|>")


def test_turns_without_numbers_are_split_into_parts_too(spark):
    """Made-up chat: 150 turns without a number, and one number that 70 different turns share."""
    rows = [(1, None, "user", f"line {i}") for i in range(150)] + [(None, 5, "user", f"again {i}") for i in range(70)]
    found = conversations.render(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r["conv_id"] or 0, r["part"], r["n_turns"]) for r in found) == [(0, 0, 64), (0, 1, 6), (1, 0, 64), (1, 1, 64), (1, 2, 22)]
    assert sorted(line for r in found for line in r["text"].split("\n") if "<|end|>" in line) == sorted(f"{r[3]}<|end|>" for r in rows)


def test_recurring_line_templates_are_dropped_after_the_first_document(spark):
    rows = [(i, f"own text number {'abcdefgh'[i] * 5} here\nPosted by user{i} in section {'pqrstuvw'[i]}\n") for i in range(8)] + [(8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(line_templates.drop_boilerplate(docs, min_agreement=0.8))
    assert found[0]["dropped"] == [] and all(found[i]["dropped"] == [1] for i in range(1, 8))
    assert (found[8]["n_lines"], found[9]["n_lines"], found[9]["n_dropped"]) == (0, 1, 0)
    cut = docs.join(line_templates.drop_boilerplate(docs, min_agreement=0.8), "doc_id").select(
        "doc_id", line_templates.without_lines("text", "dropped").alias("text"))
    assert "Posted" not in by_id(cut)[3]["text"] and "Posted" in by_id(cut)[0]["text"]


def test_different_sentences_with_the_same_beginning_stay(spark):
    """Made-up diary lines that share only their leading words."""
    ends = ["great day.", "cold night.", "long walk.", "good film.", "short trip.", "hard test."]
    docs = spark.createDataFrame([(i, f"It was a {end}") for i, end in enumerate(ends)], "doc_id long, text string")
    assert all(r["dropped"] == [] for r in line_templates.drop_boilerplate(docs).collect())


def test_every_template_of_a_leaf_is_dropped(spark):
    """Made-up pages with two link lines that begin alike; one page repeats a third line of its own."""
    links = ["Click here to read our terms", "Click here to see more offers"]
    rows = [(i, links[i % 2]) for i in range(12)] + [(12, "\n".join(["Click here to buy blue shoes"] * 30))]
    rows += [(20 + i, f"Sent from my {name} phone while on tour") for i, name in enumerate(["old", "new", "red", "big", "own", "wet"])]
    found = by_id(line_templates.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i for i, r in found.items() if r["dropped"] == [0]} == {*range(2, 12), *range(21, 26)}
    assert found[12]["dropped"] == []


def test_main_text_leaves_menus_and_comments_out(spark):
    page = ('<html><head><title>T</title></head><body><div class="site-header"><a href=/>Home</a></div><script>if (a < b) {}</script>'
            '<div class="post-content"><h1>Big &amp; small</h1><p>First\n <b>para</b> of text.<p>Second one, with more to say.</div>'
            '<div class="comments"><p>Great post, I like it!</p></div><footer>&copy; me</footer></body></html>')
    assert [b.text for b in page_blocks(page)][1:4] == ["Big & small", "First para of text.", "Second one, with more to say."]
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<p")], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in page_text.main_text(pages, page_text.train()).collect()}
    assert found[1]["text"] == "Big & small\nFirst para of text.\nSecond one, with more to say."
    assert found[2]["text"] == "" and found[2]["n_chars"] == 0 and found[1]["n_chars"] == len(found[1]["text"])


@pytest.mark.parametrize("start", [
    "<head><title>t</title><meta charset=utf-8><body>", "<head><script>'<p>'</script></head><body><svg class='a'/>", "<body><svg>",
    "<body><iframe src=a>", "<body><noscript>", "<body><template>"])
def test_tags_without_an_end_tag_do_not_hide_the_page(start):
    blocks = page_blocks(f"<html>{start}<article><p>First.</p><noscript>no</noscript><iframe>no</iframe><p>Second.</article>")
    assert [(b.text, "<head>" in b.path) for b in blocks] == [("First.", False), ("Second.", False)]


@pytest.mark.parametrize("piece", ["<p ", "<svg>", "<p \"'\" ", "<noscript>", "<p ' ", "<!a", "<div>x ", "<b>x ", "<li><ul>", "</p><a>"])
def test_broken_tags_are_read_in_linear_time(piece):
    """A megabyte of one broken piece, made up for the test; a quadratic scan would take hours."""
    started = time.process_time()
    page_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 60


def test_a_huge_page_does_not_widen_the_others():
    labeller, paths = page_text.train(40), {}
    pages = [page_text.describe(page_blocks(p), paths) for p in ["<article><p>Some words.</p></article>"] * 200 + ["<p>word" * 20_000, ""]]
    alone = [labeller.label([p])[0] for p in pages[-3:]]
    tracemalloc.start()
    together = labeller.label(pages)
    assert tracemalloc.get_traced_memory()[1] < 2e8
    tracemalloc.stop()
    assert all((a == b).all() for a, b in zip(alone, together[-3:]))


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    items = spark.createDataFrame([], "item_id string, text string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for found in (exact_dedup.exact_copies(docs), source_mixing.mix_sources(docs), simhash.near_duplicates(docs),
                  decontamination.benchmark_overlap(docs, items), repeated_passages.remove_repeats(docs),
                  line_templates.drop_boilerplate(docs), conversations.render(turns),
                  language_id.classify(docs, language_id.train(docs, F.lit(True)))):
        assert found.count() == 0


def test_one_copy_of_a_passage_stays_among_rows_that_share_an_identifier(spark):
    passage = "".join(random.Random(8).choices("abcdefg ", k=150))
    rows = [(2, passage), (2, passage), (None, "x" + passage), (None, passage), (1, "short"), (1, "short"), (3, passage + "end")]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    kept = sorted((r["doc_id"] or 9, bytes(r["kept"]).decode(), r["n_removed"]) for r in found)
    assert kept == sorted([(1, "short", 0), (1, "short", 0), (2, passage, 0), (2, "", 150), (3, "end", 150), (9, "x", 150), (9, "", 150)])


def test_copies_of_one_row_are_mixed_like_other_rows(spark):
    """30,000 copies of one made-up row, and as many words in another source."""
    rows = spark.range(30_000).select(F.lit(7).alias("doc_id"), F.lit("one two three").alias("text"), F.lit("a").alias("source"))
    rows = rows.union(spark.range(30_000).select("id", F.lit("one two three"), F.lit("b")))
    mixed = source_mixing.mix_sources(rows.repartition(6)).groupBy("target").agg(F.sum("taken").alias("taken"), F.count("doc_id").alias("n")).collect()
    assert len(mixed) == 2 and all(abs(r["taken"] - r["target"]) <= 3 and r["n"] == 30_000 for r in mixed)
    copies = source_mixing.numbered_copies(spark.createDataFrame([(1,)] * 70_000 + [(None,)] * 2, "a int").repartition(3))
    assert sorted(map(tuple, copies.groupBy("a").agg(F.max("copy"), F.count_distinct("copy")).fillna(0).collect())) == [(0, 2, 2), (1, 70_000, 70_000)]
