"""Token counts, ids and record files against the tokenizers library. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoreline.llm import bpe, token_counts, token_records

PIECES = ["a", "b", " ", "\n", "\t", "  ", "é", "的", "😀", "'s", "'ll", "1", "23", "!", "<|endoftext|>", "<|startoftext|>", "\x85", "\x1c", "\u0301", "Σ", "the", " the", "\r\n", "\0", "İ", "aaaa"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(4)
    odd = ["".join(pick.choices(PIECES, k=pick.randint(0, 25))) for _ in range(400)]
    return list(enumerate([None, "", " ", "word " * 30_000, "same", "same", *odd]))


def test_counts_equal_the_library(spark, documents, rows, tokenizers):
    library = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    got = token_counts.document_token_counts(spark, documents(rows)).collect()
    want = {(k, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 2048) for k, t in rows}
    assert set(map(tuple, got)) == want and len(got) == len(rows)


def test_ids_and_decoded_texts_equal_the_library(spark, documents, rows, tokenizers):
    library = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    want = set()
    for key, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.add((key, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert set(map(tuple, bpe.encoded_documents(spark, documents(rows)).collect())) == want


def test_records_read_back_in_order_of_keys(spark, documents, rows, tokenizers):
    library = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    want, start = [], 0
    for key, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_records.document_token_records(spark, documents(rows)).collect())) == want


def test_a_damaged_record_is_refused(spark, rows, tokenizers, tmp_path):
    docs = spark.createDataFrame(rows[:20], "doc_id long, text string").coalesce(1)
    index = token_records.write_token_records(docs, f"{tmp_path}/records", f"{tokenizers}/byte_bpe_50k.json", end_id=2)
    file = next(f for f in sorted((tmp_path / "records").glob("*.rec")) if f.stat().st_size > 40)
    content = bytearray(file.read_bytes())
    content[21] ^= 1
    file.write_bytes(bytes(content))
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_token_records(index, f"{tmp_path}/records").collect()


def test_empty_table_and_clashing_column(spark, tokenizers):
    docs = spark.createDataFrame([(1, "a b", "old")], "doc_id long, text string, N_tokens string")
    counted = token_counts.count_tokens(docs, f"{tokenizers}/word_bpe_49k.json")
    assert [tuple(r) for r in counted.collect()] == [(1, "a b", 2)]
    assert token_counts.count_tokens(docs.limit(0), f"{tokenizers}/word_bpe_49k.json").collect() == []


def test_ids_decode_apart_from_encoding(spark, tokenizers):
    docs = spark.createDataFrame([("a é 的 <|endoftext|>",), (None,), ("",)], "text string")
    file = f"{tokenizers}/byte_bpe_50k.json"
    got = bpe.decode_ids(bpe.encode_texts(docs, file), file).collect()
    assert [r.decoded_text for r in got] == ["a é 的 <|endoftext|>", "", ""]


def test_a_lean_encoder_gives_the_same_ids_in_less_memory(rows, tokenizers):
    with open(f"{tokenizers}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    texts, found, peaks = pa.array([t or "" for _, t in rows] + ["word " * 10_000] * 30), [], []
    for lean in (False, True):
        encoder = bpe.PrefixEncoder(definition, lean)
        tracemalloc.start()
        ids, size = [], 0
        for part, _ in encoder.encode(texts):
            ids.append(zlib.crc32(part.tobytes(), ids[-1] if ids else 0))
            size += len(part)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        found.append((size, ids[-1]))
    assert found[0] == found[1] and peaks[1] < peaks[0] / 2


def test_a_lean_encoder_remembers_fewer_pairs_of_tokens(tokenizers):
    with open(f"{tokenizers}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    assert bpe.PrefixEncoder(definition, lean=True).room < bpe.PrefixEncoder(definition).room / 8
