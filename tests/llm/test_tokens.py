import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm import bpe, packing, token_files
from strata.session import scratch_dir

# Made up for the test: contractions, special tokens, odd white space, marks and scripts.
TEXTS = ["", None, "Hello, World!! it's  'tis we'll they''re 's's 12345 naïve ΑΣΟΣ İstanbul", "'", "''s",
         "x <|endoftext|>y<|startoftext|><|endoftext|>", "<|endoftext|>", "aaaaaaaaaaaaaaaa aaa aaaa",
         " \n\t  x 　 　 'll\n's  's \n 're", "é café 日本語テキスト １２ ½ ²", "😀👍🏽 don't\x00\x1c\x1d x",
         "word " * 3000, "ab" * 4000, "same", "same"]


@pytest.fixture(scope="module")
def rows(spark):
    # The extra columns carry names that the operators use for their results.
    return spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int, start string")


def by_library(name, end=None):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file(name))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return tokenizer, [x + [end] for x in ids] if end is not None else ids


def test_encoding_equals_the_library(rows):
    tokenizer, expected = by_library(bpe.WORD_FILE)
    found = bpe.encode_documents(rows, bpe.tokenizer_file(bpe.WORD_FILE), decoded=True)
    for r in found.collect():
        assert r.ids == expected[r.doc_id]
        assert r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False)
    again = bpe.decode_documents(found.select("doc_id", "ids"), bpe.tokenizer_file(bpe.WORD_FILE))
    assert {r.doc_id: r.decoded for r in again.collect()} == {r.doc_id: r.decoded for r in found.collect()}


def test_encoding_equals_the_library_on_documents(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file(bpe.WORD_FILE))
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in bpe.encode_documents(documents, bpe.tokenizer_file(bpe.WORD_FILE)).collect():
        assert r.ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids


@pytest.mark.parametrize("block_ids", [7, 1 << 16])
def test_token_file_round_trip(tmp_path, block_ids):
    rng = np.random.default_rng(1)
    lengths = [0, 1, 6, 7, 8, 200, 0, 3]
    ids = [rng.integers(0, 1 << 32, n, dtype=np.uint32) for n in lengths]
    with pa.OSFile(str(tmp_path / "x"), "wb") as sink:
        writer = token_files.TokenFileWriter(sink, block_ids)
        writer.add(pa.array(range(5)), np.concatenate(ids[:5]), np.array(lengths[:5]))
        writer.add(pa.array(range(5, 8)), np.concatenate(ids[5:]), np.array(lengths[5:]))
        assert writer.finish() == (8, sum(lengths))
    with pa.OSFile(str(tmp_path / "x")) as source:
        file = token_files.TokenFile(source)
        assert all(np.array_equal(file.document(k), x) for k, x in enumerate(ids))


def test_token_files_hold_the_library_ids(spark, rows):
    _, expected = by_library(token_files.BYTE_FILE, token_files.END_ID)
    folder = scratch_dir(spark, "test-tokens")
    files = token_files.write_token_files(rows.repartition(3), bpe.tokenizer_file(token_files.BYTE_FILE), folder)
    found = sorted(token_files.read_token_files(files, folder).collect())
    assert [r.doc_id for r in found] == list(range(len(TEXTS)))
    start = 0
    for r in found:
        assert np.frombuffer(r.tokens, "<u4").tolist() == expected[r.doc_id]
        assert (r.start, r.n_tokens) == (start, len(expected[r.doc_id]))
        start += r.n_tokens


@pytest.mark.parametrize("parts", [1, 4])
def test_packing_places_each_token_once(rows, parts):
    _, expected = by_library(bpe.WORD_FILE, packing.END_ID)
    found = packing.pack_documents(rows.repartition(parts), bpe.tokenizer_file(bpe.WORD_FILE), window=256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(expected[r.doc_id])
        texts[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, ids in enumerate(expected):
        assert sum((x for _, x in sorted(texts[doc])), []) == ids
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end == 256 or end.bit_count() == 1


def test_sum_of_squares_rule():
    packer = packing.SquaresPacker(10)
    rng = np.random.default_rng(2)
    for item, length in enumerate(rng.integers(1, 10, 300)):
        counts = packer.counts.copy()

        def cost(level, length=int(length), counts=counts):
            after = counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 10
            return int((after**2).sum())

        levels = [0, *(h for h in range(1, 11 - length) if counts[h])]
        packer.place(item, 0, int(length))
        assert int((packer.counts**2).sum()) == min(map(cost, levels))


def test_no_rows(spark, rows):
    none = rows.limit(0)
    folder = scratch_dir(spark, "test-tokens")
    assert bpe.encode_documents(none, bpe.tokenizer_file(bpe.WORD_FILE)).count() == 0
    assert packing.pack_documents(none, bpe.tokenizer_file(bpe.WORD_FILE)).count() == 0
    files = token_files.write_token_files(none, bpe.tokenizer_file(token_files.BYTE_FILE), folder)
    assert token_files.read_token_files(files, folder).count() == 0


def test_query_digests(spark, small):
    from strata.llm import queries

    tokenizer = Tokenizer.from_file(bpe.tokenizer_file(bpe.WORD_FILE))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in queries.encode_and_decode(spark, small).collect()[:50]:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    pieces = queries.pack_sequences(spark, small).where("start = 0 and length = doc_tokens").collect()
    for r in pieces[:50]:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
