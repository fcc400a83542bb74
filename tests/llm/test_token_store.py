"""Exact round trips of token ids through codes and stored blocks."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from ferry.llm.interleaved_codes import FrequencyTable, decode, encode
from ferry.llm.token_store import WordTokenizer, read_store, write_store
from ferry.session import run_folder


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 63, 5000, 300_000])
def test_codes_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 40_000)
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=40_001))
    block = encode(ids, table)
    assert (decode(block, table) == ids).all()
    if n > 100_000:  # start at a checkpoint
        size = block.lanes * block.every
        assert (decode(block, table, 1, 2) == ids[size : 2 * size]).all()


def test_words_are_encoded_as_whole_texts(vocabulary):
    words = WordTokenizer.load(vocabulary)
    for text in ["", "It's a B-2, ok.", "É́ á ΑΣ. Σ", "x²µ <|endoftext|>y", "中文 テキスト", "a\x1cb\x85c\xa0d"]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.library.encode(text, add_special_tokens=False).ids


def test_store_round_trip(spark, vocabulary):
    texts = {3: "b c", 1: "Hello, world", 2: None, 9: "", 7: "x " * 3000}
    folder = run_folder(spark, "store-test")
    write_store(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), vocabulary, folder)
    library, start = WordTokenizer.load(vocabulary).library, 0
    for r in read_store(spark, folder, with_ids=True).orderBy("doc_id").collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"], r["ids"]) == (start, len(ids), ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_store(spark, vocabulary):
    folder = run_folder(spark, "store-test")
    write_store(spark.createDataFrame([], "doc_id long, text string"), vocabulary, folder)
    assert read_store(spark, folder).count() == 0
