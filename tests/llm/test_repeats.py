import numpy as np
import pytest

from strata.llm import repeats, suffixes
from strata.session import scratch_dir


def brute_force(texts, length):
    """The bytes left of each text, by listing every string of ``length`` bytes."""
    places = {}
    for n, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at : at + length], []).append((n, at))
    gone = [np.zeros(len(t), bool) for t in texts]
    for found in places.values():
        for n, at in found if len(found) > 1 else []:
            gone[n][at : at + length] = True
    return [bytes(np.frombuffer(t, np.uint8)[~g]) for t, g in zip(texts, gone, strict=True)]


@pytest.mark.parametrize(("letters", "size"), [(b"a", 300), (b"ab", 500), (b"abcdefgh", 4000), (bytes(range(256)), 3000)])
def test_suffix_array(letters, size):
    rng = np.random.default_rng(size)
    body = bytes(rng.choice(np.frombuffer(letters, np.uint8), size))
    data = np.frombuffer(body + body[100:260] + body[:40], np.uint8)
    depth = 512
    expected = sorted(range(len(data)), key=lambda i: bytes(data[i:]))
    order = suffixes.suffix_array(data, depth)
    assert sorted(order) == list(range(len(data)))
    cut = [bytes(data[i : i + depth]) for i in order]
    assert cut == [bytes(data[i : i + depth]) for i in expected]
    wanted = rng.random(len(data)) < 0.3
    part = [i for i in suffixes.suffix_array(data, depth, wanted) if wanted[i]]
    assert [bytes(data[i : i + depth]) for i in part] == [bytes(data[i : i + depth]) for i in expected if wanted[i]]


def made_up_texts():
    rng = np.random.default_rng(5)

    def prose(n):
        return "".join(rng.choice(list("abcdefghij klmnoé"), n))

    passage, other = prose(300), prose(70)
    texts = ["", None, prose(500), passage, prose(90) + passage + prose(80), passage[:150] + prose(100), "x" * 400, "xy" * 90,
             prose(30) + passage[40:] + prose(5) + passage[:200], other, other + prose(200), other[:59], prose(1000)]
    texts += [texts[-1]] * 3 + [prose(100) + texts[2] + "."]
    return texts + [passage[100:180] + prose(40) for _ in range(30)] + ["x" * 59, "x" * 60, "x" * 61]


@pytest.mark.parametrize("most", [2000, 4])
def test_removed_strings_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "SURROUNDINGS", most)
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = repeats.remove_repeats(rows.repartition(3), scratch_dir(spark, "test-repeats"), length=60, anchor=16).collect()
    raw = [(t or "").encode() for t in texts]
    expected = brute_force(raw, 60)
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        assert bytes(r.kept) == expected[r.doc_id], r.doc_id
        assert r.n_bytes == len(raw[r.doc_id]) == len(r.kept) + sum(s.end - s.start for s in r.spans)


def test_a_very_common_passage(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SURROUNDINGS", 20)
    rng = np.random.default_rng(8)

    def prose(n):
        return "".join(rng.choice(list("abcdefghij klmno"), n))

    # Passages shorter and longer than the strings, with like and unlike text on either side.
    short, long, ends = prose(120), prose(330), [prose(90) for _ in range(3)]
    texts = [prose(rng.integers(0, 150)) + p + prose(150) for p in (short, long) for _ in range(60)]
    texts += [ends[k % 3] + short + ends[k % 2] + prose(k) for k in range(40)] + [long[k:] + prose(9) for k in range(0, 200, 9)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.remove_repeats(rows.repartition(3), scratch_dir(spark, "test-repeats")).collect()
    expected = brute_force([t.encode() for t in texts], 200)
    assert {r.doc_id: bytes(r.kept) for r in found} == dict(enumerate(expected))


def test_no_rows_and_repeated_ids(spark):
    rows = spark.createDataFrame([(1, "a" * 40 + "b" * 40), (1, "a" * 40 + "b" * 40), (None, "c" * 10)], "doc_id long, text string")
    assert repeats.remove_repeats(rows.limit(0), scratch_dir(spark, "test-repeats")).count() == 0
    found = repeats.remove_repeats(rows, scratch_dir(spark, "test-repeats"), length=60, anchor=16).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in found) == [(0, 10), (1, 0), (1, 0)]
