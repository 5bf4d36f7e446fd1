import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from strata.llm import language, privacy, quality, queries
from strata.session import scratch_dir


def plain_measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark, small):
    texts = ["", None, " \n ", "a", "a b c a b c", "a b a b a b", "x\n\nx\n x\nx", "é# $%\x0bü|\n<>&*", "a b c\nd a b c", "w " * 5000]
    texts += [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    data = pa.array(texts)
    flat, offsets = quality.P.flat(data)
    found = quality.measure(data, flat, offsets, quality.Words(flat, offsets))
    assert list(zip(*(f.tolist() for f in found), strict=True)) == [plain_measures(t) for t in texts]


def test_classifier_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = "crc32(cast(doc_id as string)) % 4 = 0"
    model = quality.train(docs, labels.where(f"not {held_out}"))
    judged = quality.judge(docs.join(labels.where(held_out), "doc_id"), model).where("not verdict.base_failed").select("quality", "verdict.kept").collect()
    assert len(judged) > 500
    assert np.mean([r.kept == (r.quality == 1) for r in judged]) > 0.97


@pytest.mark.parametrize("n_bad", [1, 40])
def test_classifier_with_few_bad_labels(spark, data_root, n_bad):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    # The bad documents last in the order in which labels are picked.
    bad = labels.where("quality = 0").orderBy(quality.F.xxhash64("doc_id").desc()).limit(n_bad)
    model = quality.train(docs, labels.where("quality = 1").union(bad))
    assert model is not None
    judged = quality.judge(docs.join(labels, "doc_id"), model).where("not verdict.base_failed").select("quality", "verdict.kept").collect()
    good, junk = ([r.kept for r in judged if r.quality == k] for k in (1, 0))
    assert np.mean(good) > 0.97 and (n_bad < 40 or np.mean(junk) < 0.1)


def test_quality_without_labels_and_rows(spark):
    docs = spark.createDataFrame([(1, "w%d " * 3, "x"), (None, None, "x"), (2, " ".join(map(str, range(60))), None)], "doc_id long, text string, verdict string")
    labels = spark.createDataFrame([(7, 1), (None, 0), (1, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    assert model is None
    judged = {r.doc_id: r.verdict for r in quality.judge(docs, model).collect()}
    assert [judged[k].kept for k in (1, None, 2)] == [False, False, True] and judged[2].probability is None
    assert quality.judge(docs.limit(0), model).count() == 0


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = "crc32(cast(doc_id as string)) % 3 = 1"
    model = language.train(docs.where(f"not {held_out}"), scratch_dir(spark, "test"))
    found = docs.where(held_out).join(language.identify(docs, model), "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98


def test_language_backs_off_and_knows_no_letters(spark):
    rows = [(1, "aba aba bab", "xx"), (2, "cdc dcd", "yy"), (3, "aba", None), (4, None, "xx"), (5, "12 - 3!", "yy"), (None, "CDC", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, scratch_dir(spark, "test"))
    unseen = pa.array(["abab", "dcdcd", "", None, "42", "Aba x"])
    languages, scores = model.predict(unseen)
    assert languages == ["xx", "yy", "und", "und", "und", "xx"]
    assert all(0 <= s <= 1 for s in scores) and list(scores[2:5]) == [0, 0, 0]
    assert language.identify(docs.limit(0), model).count() == 0
    nothing = language.train(docs.limit(0), scratch_dir(spark, "test"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


# The personal data below is made up for the test.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and privacy.passes_luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    found = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, good)) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text) if good(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_patterns_equal_their_plain_form():
    assert privacy.passes_luhn("4111111111111111") and not privacy.passes_luhn("4111111111111112")
    rng = np.random.default_rng(6)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (555) 010-0199", "10.0.0.255", "1.2.3.256", "a@b.c", "@", ".", "-", " ", "9", "+", "(", "x.y@z-1.example.com", "00255", "é", "%", "\n", "1.2.3.4.5"]
    for _ in range(4000):
        text = "".join(rng.choice(parts, rng.integers(1, 12)))
        assert privacy.find_personal_data(text) == plain_spans(text), text
    assert privacy.find_personal_data("9" * 300_000 + "a" * 300_000) == []


def test_personal_data_digests(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = queries.find_personal_data(spark, small).collect()
    assert len(found) == len(texts) and sum(r.n_email + r.n_ip + r.n_phone for r in found) > 0
    for r in found:
        base = plain_spans(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, *_ in base) for kind in PLAIN)
        listed = [":".join(map(str, s)) for s in base]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) or not listed


def test_terms_that_disclose_an_entity_go(spark):
    filler = [" ".join(f"w{chr(97 + k % 26)}{chr(97 + k * j % 26)}q" for k in range(40)) for j in range(1, 60)]
    texts = [f"{f} Zanzibert wrote from zed@example.com today {f}" for f in filler[:6]]
    # Copies of one text are no evidence for the words that stand in it.
    texts += ["Onlyhere is ann@example.com again"] * 9 + filler + [None, "", "Zanzibert"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in privacy.protect(rows, scratch_dir(spark, "test")).collect()}
    assert len(found) == len(texts)
    for i in range(6):
        assert "[TERM]" in found[i].text and "[EMAIL]" in found[i].text and "Zanzibert" not in found[i].text
    assert found[6].text == "Onlyhere is [EMAIL] again"
    # A disclosing term goes in texts without the entity as well.
    assert found[len(texts) - 1].text == "[TERM]"
    assert all(found[i].text == texts[i] and not found[i].spans for i in range(15, len(texts) - 1))
    assert privacy.protect(rows.limit(0), scratch_dir(spark, "test")).count() == 0


def invented_words(number):
    return " ".join("".join(chr(97 + (k * number + k // 7 + j * j) % 26) for j in range(4)) for k in range(200))


def test_terms_of_rare_entities_and_signatures_go(spark):
    # Names and addresses are made up for the test.
    texts = [invented_words(n % 26) + f" {'x' * (n + 3)}" for n in range(100)]
    texts += [f"{texts[0]} Quillfeather can be reached at qf@example.com {texts[1]}"]
    signature = "Regards from your friend and colleague in the northern harbour office Brambleworth bw@example.com"
    texts += [f"{t} {signature}" for t in texts[:50]]
    texts += [f"{t} Farnsbarrow fb@example.com" for t in texts[50:60]]
    texts += [f"Farnsbarrow {texts[60]} {texts[61]} Farnsbarrow fb@example.com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in privacy.protect(rows, scratch_dir(spark, "test")).collect()}
    assert "Quillfeather" not in found[100] and "[TERM]" in found[100]
    assert not any("Brambleworth" in t for t in found.values())
    # Far from the address, too.
    assert "Farnsbarrow" not in found[len(texts) - 1] and found[len(texts) - 1].count("[TERM]") >= 2
    assert all(found[i] == texts[i] for i in range(100))


def test_address_parts_of_any_length():
    # Python refuses to convert more than 4300 digits.
    zeros = "0" * 5000
    text = f"1.2.3.{zeros}7 1.2.3.{zeros}256 {zeros}.0.0.0"
    assert [(k, text[a:b]) for k, a, b in privacy.find_personal_data(text)] == [("ip", f"1.2.3.{zeros}7"), ("ip", f"{zeros}.0.0.0")]


def test_names_after_an_apostrophe_go(spark):
    # Names and addresses are made up for the test.
    names = ["o'sullivan", "O'Reilly", "o'malley", "d'Tremaine"]
    texts = [invented_words(n) for n in range(26)]
    texts += [f"{texts[k]} {name} {k}{k}@example.com {texts[k + 9]}" for k, name in enumerate(names)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = " ".join(r.text for r in privacy.protect(rows, scratch_dir(spark, "test")).collect())
    assert not [name for name in names if name[2:] in found]


def test_copies_go_row_by_row(spark):
    base = " ".join(f"word{k * k % 97}" for k in range(300))
    near = [base + " end", base + " END", base.upper() + " end"]
    rows = [(None, near[0]), (None, "clean text without an id"), (None, "another one"), (1, base), (7, near[1]), (7, "shares its id only"),
            (9, "repeated row"), (9, "repeated row"), (None, "repeated, no id"), (None, "repeated, no id"), (None, near[2]), (1, base)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, tag string")
    expected = sorted({(i or 0, t) for i, t in rows if t not in near})
    for stages in ([corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies], [corpus_pipeline.drop_near_copies]):
        left = docs
        for stage in stages:
            left = stage(spark, left, "")
        assert left.columns == docs.columns
        assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == expected


@pytest.mark.parametrize("rows", ["all", "none"])
def test_stages_handle_odd_rows(spark, odd, rows):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs if rows == "all" else docs.limit(0)
    columns = docs.columns
    docs = docs.withColumn("id", docs["doc_id"] + 1).withColumn("key", docs["lang"])
    # Names that the stages use for columns of their own.
    for name in ["_id", "_hash", "_n", "_other", "_verdict", "_spans", "_terms", "terms", "tag"]:
        docs = docs.withColumn(name, docs["lang"])
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = f"{scratch_dir(spark, 'test')}"
        stage(spark, docs, odd).write.parquet(out)
        before, docs = docs, spark.read.parquet(out)
        assert (docs.count() > 0) == (rows == "all"), name
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns and set(columns) <= set(docs.columns)
