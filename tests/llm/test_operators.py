"""Corpus operators on small made-up texts, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from polder.llm import (
    attention_lm,
    chat,
    decontaminate,
    lm_scoring,
    mixture,
    near_duplicates,
    repeated_lines,
    shards,
    token_prefix,
    toxicity,
    vector_search,
)

SCHEMA = "doc_id long, text string, source string, overlap int, shard int, copies int"


def words(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, first: int = 0):
    """Rows with missing values and with columns named like the operators' own."""
    return spark.createDataFrame([(first + i, t, None, 1, 2, 3) for i, t in enumerate(texts)], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("block_bytes", [2_000_000, 40])
def test_overlap_finds_windows_and_their_place(spark, block_bytes):
    item = "Alpha, beta gamma delta; epsilon zeta eta theta iota kappa lambda"
    bench = spark.createDataFrame([(7, item), (8, "Tiny item"), (9, None), (10, "")], "item_id long, text string")
    text = "Ünder ALPHA beta-gamma delta epsilon zeta eta theta iota kappa! end"
    docs = documents(spark, [text, "tiny ITEM", "alpha beta", None, ""])
    rows = {r.doc_id: r.overlap for r in decontaminate.with_overlap(docs, bench, block_bytes=block_bytes).collect()}
    assert (rows[0].n_words, rows[0].n_hit, rows[0]["items"]) == (12, 10, ["7"])
    assert text[rows[0].spans[0].start : rows[0].spans[0].end] == "ALPHA beta-gamma delta epsilon zeta eta theta iota kappa"
    assert rows[1]["items"] == ["8"] and [rows[i].n_hit for i in (2, 3, 4)] == [0, 0, 0]
    kept = decontaminate.without_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4}


def test_packing_fills_tightest_shard():
    assert best_loads([6, 5, 4, 3, 2], 10) == [10, 10]
    rng = random.Random(3)
    sizes = [rng.randrange(1, 100) for _ in range(500)]
    loads = np.bincount(shards.pack_into(sizes, 7), sizes, 7)
    assert loads.max() <= 1.01 * sum(sizes) / 7


def best_loads(sizes, capacity):
    return np.bincount(shards.best_fit_decreasing(sizes, capacity), sizes).astype(int).tolist()


def test_shards_keep_equal_texts_together_and_cut_giants(spark):
    rows = [(i, f"t{i % 40}", 10) for i in range(200)] + [(1000 + i, "giant", 10) for i in range(300)] + [(None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long")
    placed = shards.with_slot(shards.with_shard(docs, "text", "size", shards=5), "shard", "doc_id", rows_per_cell=20).toPandas()
    assert len(placed) == len(rows)
    small = placed[placed.text.fillna("").str.startswith("t")]
    assert (small.groupby("text")["shard"].nunique() == 1).all()
    assert placed.groupby("shard")["size"].sum().max() <= 1.3 * 5000 / 5
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])
    assert shards.with_shard(docs.limit(0), "text", "size", shards=5).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base, texts = words(1, 120), []
    for i in range(40):  # copies with ever more changes, linked in chains
        copy = list(base)
        for j in range(i // 4):
            copy[(7 * j + i) % 120] = f"x{i}-{j}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(s, 60)) for s in range(2, 12)] + ["one two", "ONE\ttwo", None, "", " \n", texts[0]]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == least
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.without_near_duplicates(docs.union(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_chat_windows_read_back(spark):
    # conversations made up for the test
    odd = ["<|im_end|>", r"<\|im_start|> [INST]", "", None, "long " * 300, r"\[/INST] <\\</s>"]
    rows = [(c, t, ["system", "user", "assistant"][0 if t == 0 else 1 + t % 2], odd[(c + t) % 6]) for c in (1, 2) for t in range(40)]
    rows += [(None, None, None, None), (3, 0, "assistant", "hi"), (3, 0, "assistant", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    parts = chat.format_windows(turns, budget=400, history=100)
    read = parts.select("*", chat.read_turns(parts.formatted).alias("turns"), chat.read_loss(parts.formatted, parts.loss).alias("said"))
    got = sorted(read.collect(), key=lambda r: (r.conv_id or 0, r.window))
    for conv in (1, 2, 3, None):
        want = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        mine = [r for r in got if r.conv_id == conv]
        assert [tuple(t) for r in mine for t in r.turns[r.n_repeated :]] == want
        assert "".join(r.said for r in mine) == "".join(t for role, t in want if role == "assistant")
        assert conv not in (1, 2) or (len(mine) > 1 and all(r.turns[0].role == "system" for r in mine))


def test_chat_windows_keep_to_the_budget_of_a_tokenizer(spark):
    from tokenizers import Tokenizer

    # long conversations made up for the test
    said = ["Сколько стоит билет до Владивостока на завтра? ", "明天去北京的火车票多少钱？", "Unquestionably idiosyncratic! ", "¿Dónde está? 🙂 "]
    roles = ["user", "assistant"]
    rows = [(c, t, roles[t % 2] if t else "system", said[c] * (1 + (7 * t) % 12)) for c in range(4) for t in range(120)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    turns = turns.withColumn("written", chat.written(F.col("role"), F.col("text")))
    turns = turns.withColumn("n", token_prefix.token_count(spark, "written", tokenizer("byte_bpe_50k.json"))["n_tokens"])
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    windows = []
    for tokens in (None, "n"):
        shown = [r.formatted for r in chat.format_windows(turns, tokens=tokens).collect()]
        assert max(len(library.encode(s, add_special_tokens=False).ids) for s in shown) <= 2048
        windows.append(len(shown))
    assert windows[1] < windows[0]


def test_characters_are_classed_as_by_the_tokenizer():
    """Also characters assigned in recent Unicode versions."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    counter = token_prefix.PrefixCounter(open(tokenizer("byte_bpe_50k.json"), encoding="utf-8").read())
    some = [*range(0, 0x3000), *range(0xA000, 0xAC00), *range(0x10000, 0x20000, 3), 0x2B73A, 0x2EBF0, 0x31350, 0x323B0]
    texts = [f"{chr(c)}'s1{chr(c)}" for c in some]
    found = library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, e in zip(texts, found, strict=True) if counter.count(t) != len(e.ids)] == []



def test_token_counts_of_all_prefixes():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    counter = token_prefix.PrefixCounter(open(tokenizer("byte_bpe_50k.json"), encoding="utf-8").read())
    parts = ["the", " ", "  ", "\n", "'re", "'r", "12", "é", "—!!", "<|endoftext|>", "<|end", "\t", "don't", "字", "\x1c", "aaaa"]
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert counter.prefixes(text) == want and counter.count(text) == want[-1]


def test_token_count_column(spark):
    docs = documents(spark, ["one two three", None, ""])
    got = docs.select(token_prefix.token_count(spark, "text", tokenizer("byte_bpe_50k.json"), limit=2).alias("c")).collect()
    assert [(r.c.n_tokens, r.c.cut) for r in got] == [(3, 7), (0, 0), (0, 0)]


def test_best_passages_equal_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        weights = [rng.choice([2.0, 3.5, -0.5, -0.5, -0.5, -0.5]) for _ in range(12)]
        found = toxicity.best_passages([(i, w) for i, w in enumerate(weights) if w > 0], -0.5)

        def maximal(lo, hi):  # best part first, then the rest on both sides
            spans = [(sum(weights[a:b]), a - b, a) for a in range(lo, hi) for b in range(a + 1, hi + 1)]
            weight, length, a = max(spans, default=(0, 0, 0))
            if weight <= 0:
                return []
            return [*maximal(lo, a), (a, a - length - 1, weight), *maximal(a - length, hi)]

        assert sum(w for *_, w in found) == pytest.approx(sum(w for *_, w in maximal(0, 12)))


def test_toxicity_on_held_out_texts(spark):
    # insults made up for the test
    texts = [" ".join(words(i, 60, 400) + (["vilefoo", "grimbar"][i % 2 :][:1] if i % 5 == 0 else [])) for i in range(600)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.learn_toxicity(docs, labels)).toPandas().sort_values("doc_id")
    flagged = [r["score"] >= 0.3 for r in scored.toxicity]
    assert flagged == [i % 5 == 0 for i in range(600)] + [False, False]
    spot = scored.toxicity.iloc[500]["passages"][0]
    assert "vilefoo" in texts[500][spot["start"] : spot["end"]]


def test_repeated_passages_go_and_first_stays(spark):
    passage = [" ".join(words(50 + i, 20)) for i in range(3)]
    texts = ["\n".join(["start", *passage, "end"]), "\n".join([*passage, "own line"]), passage[0], None, "", "\n".join(["end", passage[1]])]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert [got[i].text for i in range(6)] == [texts[0], "own line", texts[2], None, "", texts[5]]
    assert repeated_lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_repeats_that_overlap_leave_the_first_run_whole(spark):
    line, other = " ".join(words(90, 25)), " ".join(words(91, 25))
    texts = ["\n".join([line] * 4), "\n".join([other, line] * 3), "\n".join([line] * 3 + ["end"])]
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: "\n".join([line] * 2), 1: "\n".join([other, line]), 2: "end"}


def test_attention_gradient_and_causality():
    rng = np.random.default_rng(1)
    texts = [np.repeat(rng.integers(0, 60, 40)[:, None], 2, 1) for _ in range(50)]
    model = attention_lm.train(texts, np.ones(61), steps=3, batch=8)
    model.weights = {n: w.astype(np.float64) for n, w in model.weights.items()}
    ids, following = texts[0][None, : attention_lm.WINDOW], texts[0][None, 1 : attention_lm.WINDOW + 1, 0]
    _, gradient = model.gradients(ids, following)
    for name in ("query", "value", "mix", "up", "out"):
        weight = model.weights[name]
        at, step = np.unravel_index(np.abs(gradient[name]).argmax(), weight.shape), 1e-5
        losses = []
        for sign in (1, -1):
            weight[at] += sign * step
            losses.append(model.gradients(ids, following)[0])
            weight[at] -= sign * step
        assert (losses[0] - losses[1]) / (2 * step) == pytest.approx(gradient[name][at], rel=1e-4)
    changed = ids.copy()
    changed[0, 10:] = 5
    assert np.allclose(model.log_odds(ids, following)[0, :10], model.log_odds(changed, following)[0, :10], atol=1e-5)


def test_log_probability_beats_counts_on_held_out_texts(spark):
    tongues = [[f"{p}{i}" for i in range(60)] for p in ("th", "zu")]  # two made-up languages
    texts = [" ".join(random.Random(i).choices(tongues[i % 2], k=80)) for i in range(400)]
    docs = documents(spark, [*texts, None, "never seen"])
    ranks = "file://" + tokenizer("byte_bpe_50k.tiktoken")
    got = lm_scoring.with_log_probability(docs, F.col("doc_id") < 300, ranks).toPandas().set_index("doc_id").sort_index()
    held = got.loc[300:399]
    assert (held.score > held.base_score).mean() > 0.95
    assert got.n_tokens[400] == 1 and got.n_known[401] == 1 and got.train_tokens[0] == 300 * 81


def test_word_counts_and_base_score_equal_brute_force(spark):
    # odd white space, bytes outside ASCII, repeated rows and one long text
    texts = ["Tab\tand\x0bline\nÉté ÉTÉ\u00a0été 's it's", " lead  lead ", "", None, "\u3000 \x1cx", "tab and", "tab and", "long Word " * 50_000]
    docs = documents(spark, texts)
    ranks = "file://" + tokenizer("byte_bpe_50k.tiktoken")
    got = lm_scoring.with_log_probability(docs, F.col("doc_id") != 5, ranks).toPandas().set_index("doc_id")
    tokens = [[*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), None] for t in texts]
    seen = Counter(w for i, ws in enumerate(tokens) if i != 5 for w in ws)
    base = math.log10(seen.total() + 0.1 * (len(seen) + 1))
    for i, ws in enumerate(tokens):
        assert (got.n_tokens[i], got.n_known[i], got.train_tokens[i]) == (len(ws), sum(seen[w] > 0 for w in ws), seen.total())
        assert got.base_score[i] == pytest.approx(sum(math.log10(seen[w] + 0.1) - base for w in ws))
    assert np.isfinite(got.score).all()
    assert lm_scoring.with_log_probability(docs.limit(0), F.lit(True), ranks).count() == 0


def test_every_training_row_shapes_the_language_model(spark):
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    subwords = lm_scoring.SubwordEnds(ranks)
    tokens = (subwords.encoding.decode([i]).strip() for i in range(1000, 20_000))
    own = [t for t in dict.fromkeys(tokens) if t.isascii() and t.isalpha() and t.islower()][:6000]
    texts = [f"the {w} of" for w in own]  # each word is in one row only
    assert len(own) > 5000
    met = np.unique(subwords(pa.array([w.encode() for w in own]))[:, 1])
    sent = spark.sparkContext.broadcast(ranks)
    rows = documents(spark, texts).selectExpr("doc_id", "binary(text) text", "true training")
    encoded = lm_scoring.encoded_texts(rows, sent, pa.table({"word": [b"the", b"of"], "n": [9, 9]}))
    model = lm_scoring.fit_model(encoded, np.ones(subwords.end + 1), 4 * len(texts))
    assert np.abs(model.weights["last"][met]).sum(1).all()
    assert lm_scoring.training_rounds(4 * len(texts)) == [1.0] and lm_scoring.training_rounds(10**10)[-1] == 1.0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-90, 90, (700, 6))
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [1, None, 2, 3, 4, 5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vector_search.nearest_by_product(table, table.filter("vec_id % 50 = 0"), pivots=8, sample_rows=64, block=5)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got.collect()}
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]
    assert vector_search.nearest_by_product(table.limit(0), table).count() == 0


def test_flow_prefers_first_copies():
    # sources a and b share a pattern; its words go where no others are
    assert mixture.route([(10, [0]), (10, [0, 1])], [10, 10], 2) == [10, 10]
    assert mixture.route([(10, [0]), (10, [1])], [20, 5], 2) == [20, 5]
    assert mixture.target_sizes([10, 100], [5, 1], 60, 2) == [20.0, 40.0]


def test_mix_reaches_targets(spark):
    rows = [(i, ["a", "b", None][i % 3], 1 + i % 50) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, "a", None)], "doc_id long, source string, size long").selectExpr("*", "array(source) s")
    targets = {"a": 40_000.0, "b": 9_000.0, None: 25_000.0}
    runs = [mixture.with_copies(docs, "s", "size", "doc_id", targets).toPandas().sort_values("doc_id") for _ in range(2)]
    assert runs[0].copies.tolist() == runs[1].copies.tolist() and runs[0].copies.max() == 2
    taken = (runs[0]["size"] * runs[0].copies).groupby(runs[0].source.fillna("-")).sum()
    assert [taken["a"], taken["b"], taken["-"]] == pytest.approx([40_000, 9_000, 25_000], abs=60)


def test_digest_of_a_conversation(spark):
    from polder.llm import queries

    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id long, turn int, role string, text string")
    row = queries.chat_digest(turns).first()
    assert row.turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest() and row.loss_chars == 1
