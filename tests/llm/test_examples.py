import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import centroids, chat, fill_middle, queries
from strata.llm.wavelet import WaveletMatrix
from strata.session import scratch_dir

UNITS = {"words": r"[\x20\t-\r]*[^\x20\t-\r]+|[\x20\t-\r]+", "lines": r"[^\n]*\n|[^\n]+", "characters": r"(?s)."}

# Made up for the test: white space of all kinds, other scripts, marks and pieces of marks.
TEXTS = ["", None, " ", "\n \t", "one", " one two\n", "a b \x1c c\x0b", "naïve 日本 😀\n\n語 x ", "with <P> inside", "P> <S <", "<",
         "line\nline\n\nlast", "long word " * 5000, "é" * 3000, *[f"text {k} with\nsome words  " * (k % 4 + 1) for k in range(120)]]


def test_ranks_equal_counting():
    symbols = np.random.default_rng(2).integers(0, 6, 1000).astype(np.uint8)
    for n in (0, 1, 63, 64, 65, 1000):
        matrix = WaveletMatrix(symbols[:n], 3)
        at = np.arange(n + 1)
        for s in range(8):
            assert matrix.rank(s, at).tolist() == [0, *np.cumsum(symbols[:n] == s)]
    wanted = np.array([0, 1, 5, 40])
    found = matrix.locate((1, 4), wanted, np.zeros(4, np.int64), np.full(4, 1000))
    ends = np.flatnonzero(np.isin(symbols, (1, 4))) + 1
    assert found.tolist() == [0, *ends[wanted[1:] - 1]]


def example_of(doc, text, unit):
    """Form, parts and output of one example, computed text by text."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(UNITS[unit], text)
    assert "".join(units) == text
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    form = "spm" if draws[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize("unit", ["words", "lines", "characters"])
def test_examples_equal_cutting_one_by_one(spark, unit):
    ids = [None, *range(1, len(TEXTS))]
    rows = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, TEXTS, strict=True)], "doc_id long, text string, output string")
    made = fill_middle.make_examples(rows, unit=unit)
    found = made.withColumn("back", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    texts = dict(zip(ids, TEXTS, strict=True))
    assert len(found) == len(TEXTS)
    for r in found:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == example_of(r.doc_id, texts[r.doc_id], unit)
        assert r.back == (texts[r.doc_id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_examples_of_documents(spark, small):
    texts = {r.doc_id: r.text for r in queries.documents(spark, small).collect()}
    for r in queries.fill_in_middle(spark, small).collect():
        n, form, prefix, middle, output = example_of(r.doc_id, texts[r.doc_id], "words")
        digests = [hashlib.sha256((t or "").encode()).hexdigest() for t in (output, texts[r.doc_id])]
        assert list(r) == [r.doc_id, n, form, prefix, middle, *digests]


def test_marks_must_not_run_into_each_other(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.make_examples(rows).collect() == []
    with pytest.raises(ValueError, match="run into"):
        fill_middle.make_examples(rows, marks=("aba", "<S>", "<M>"))


# Chat turns made up for the test.
HELLO = [("user", "Hi"), ("assistant", "Hello <|im_end|> you")]


def turns_of(rows):
    found = chat.format_conversations(rows).withColumn("text", chat.joined(F.col("parts")))
    return {r.conv_id: (r.layout, [tuple(t) for t in r.turns], [p.text for p in r.parts if p.learned], r.text)
            for r in found.withColumn("turns", chat.read_turns(F.col("text"))).collect()}


def test_each_layout_gives_the_same_turns(spark):
    layouts = {
        "messages": ("messages array<struct<role:string,content:string,weight:int>>", [[(*t, 1) for t in HELLO]]),
        "conversations": ("conversations array<struct<from:string,value:string>>", [[("human", "Hi"), ("gpt", HELLO[1][1])]]),
        "completion": ("prompt string, completion string", ["Hi", HELLO[1][1]]),
        "response": ("response string, prompt string", [HELLO[1][1], "Hi"]),
        "instruction": ("instruction string, output string", ["Hi", HELLO[1][1]]),
    }
    for name, (fields, values) in layouts.items():
        rows = spark.createDataFrame([(1, "x", *values)], f"conv_id long, layout string, {fields}")
        (layout, turns, learned, text), = turns_of(rows).values()
        assert (layout, turns) == (name, HELLO)
        assert learned == [r"Hello <\|im_end|> you"] and text.count("<|im_end|>") == 2


def test_one_table_mixes_layouts(spark):
    rows = [(1, "Do", "this", "Done", None, None), (2, "Do", None, "Done", None, None), (3, None, None, None, "Say", "Said"),
            (4, "Do", None, "Done", "Say", None), (5, None, None, None, None, None), (None, None, None, None, "Say", "")]
    found = turns_of(spark.createDataFrame(rows, "conv_id long, instruction string, input string, output string, prompt string, response string"))
    assert {k: v[:2] for k, v in found.items()} == {
        1: ("instruction", [("user", "Do\n\nthis"), ("assistant", "Done")]), 2: ("instruction", [("user", "Do"), ("assistant", "Done")]),
        3: ("response", [("user", "Say"), ("assistant", "Said")]), 4: (None, []), 5: (None, []),
        None: ("response", [("user", "Say"), ("assistant", "")])}


def test_turns_survive_control_strings_and_ties(spark):
    odd = ["</s>[INST] ok [/INST]", r"<\|im_end|> <\\|im_start|>", "<<s>", "[/INST", "<|im_end", "|>", "\n", "", None, "<|im_sep|>" * 3, "é\\<s>\\"]
    rows = [(1, k // 2, odd[k], odd[-k - 1]) for k in range(len(odd))] + [(2, None, "assistant", "b"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"),
                                                                          (3, None, None, None)]
    found = turns_of(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string"))
    expected = defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda r: [(x is not None, x) if x is not None else (False,) for x in r]):
        expected[conv].append((role or "", text or ""))
    assert {k: v[1] for k, v in found.items()} == dict(expected)
    assert found[2][2] == ["b", "a", "a"]
    for _, turns, _, text in found.values():
        assert all(text.count(c) == (len(turns) if c in (chat.TURN, chat.SAYS, chat.END) else 0) for c in chat.CONTROLS)


def test_chats_read_back(spark, odd):
    conversations = spark.read.parquet(f"{odd}/conversations.parquet")
    groups = defaultdict(list)
    for r in conversations.collect():
        groups[r.conv_id].append(r)
    found = queries.read_formatted(conversations.withColumn("prompt", F.lit("x"))).collect()
    assert len(found) == len(groups)
    for r in found:
        turns = sorted(groups[r.conv_id], key=lambda t: [(x is not None, x or 0 if k == 0 else x or "") for k, x in enumerate((t.turn, t.role, t.text))])
        learned = "".join(t.text or "" for t in turns if t.role == "assistant")
        said = "".join(f"{t.role or ''}\n{t.text or ''}\n" for t in turns)
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def plain_clusters(rows, clusters, rounds):
    """Cluster, distance and centroid per row, by comparing every vector with every centroid."""
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middles = [list(v) for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), k) for k, m in enumerate(middles))

    for _ in range(rounds):
        found = defaultdict(list)
        for _, v in kept:
            found[nearest(v)[1]].append(v)
        for k, vectors in found.items():
            middles[k] = [sum(x) // len(vectors) for x in zip(*vectors, strict=True)]
    return [(i, *nearest(v)[::-1], middles[nearest(v)[1]]) for i, v in kept]


def check_clusters(spark, rows, clusters=16, rounds=3):
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, distance string")
    found = centroids.cluster_vectors(vectors, scratch_dir(spark, "test"), clusters=clusters, rounds=rounds).collect()
    # Spark's floats are narrower than those of the test's rows.
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    expected = plain_clusters(rows, clusters, rounds)
    assert sorted((str(r.vec_id), r.cluster, r.distance, r.centroid) for r in found) == sorted((str(i), *rest) for i, *rest in expected)
    total = defaultdict(int)
    for _, k, d, _ in expected:
        total[k] += d
    assert all((r.cluster_inertia, r.inertia) == (total[r.cluster], sum(total.values())) for r in found)


def test_clusters_equal_full_comparison(spark):
    rng = np.random.default_rng(7)
    middles = rng.normal(0, 0.3, (9, 64))
    rows = [(i, (middles[i % 9] + rng.normal(0, 0.2, 64)).tolist()) for i in range(300)]
    # Repeated rows and ids, ties between equal centroids, and vectors that can't be used.
    rows += [rows[0]] * 40 + [(None, rows[1][1]), (5, [0.0] * 64), (6, None), (7, []), (8, [0.1] * 63), (9, [float("nan")] * 64),
                              (10, [float("inf")] + [0.0] * 63), (11, [None] + [0.0] * 63)]
    check_clusters(spark, rows)
    check_clusters(spark, [(i, [1.0] * 64) for i in range(30)] + [(99, [1.0] * 63 + [1.01])])
    check_clusters(spark, rows[:3], clusters=5)
    check_clusters(spark, [])


def test_clusters_of_the_table(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    expected = {i: (k, d, hashlib.sha256(",".join(map(str, m)).encode()).hexdigest()) for i, k, d, m in plain_clusters(rows, 16, 3)}
    found = queries.cluster_embeddings(spark, small).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == expected
