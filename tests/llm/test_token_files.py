import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vigil.llm import queries, token_files
from vigil.llm.queries import tokenizer_file
from vigil.session import run_folder

SCHEMA = "doc_id long, text string, start string, hash int"
PIECES = st.sampled_from([" ", "  ", "\n", " \n", "\t", " ", " ", "\x1c", "'s", "'", "word", "Ünï", "日本", "12", "!?", "<|endoftext|>", "🙂",
                          "é", "ñ", "×", "÷", "ж", "\u00a0", "\u3000", "_", "a", "(", "'re", "\r", "½", "\u0301"])
ENCODER = token_files.PayloadEncoder(tokenizer_file(), end_id=0)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_file())


@settings(max_examples=3000, deadline=None)
@given(st.lists(PIECES, max_size=12).map("".join))
def test_payloads_are_the_library_s_ids(library, text):
    found = next(ENCODER.encode(pa.array([text])))
    assert np.frombuffer(found, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_perfect_hash_gives_every_key_its_own_slot(count):
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 64, count, dtype=np.uint64))
    assert sorted(token_files.PerfectHash.build(hashes).slots(hashes)) == list(range(len(hashes)))


def test_every_document_is_found_again(spark, tmp_path, library):
    texts = {7: "b c", 1: "one two  three\n four", 3: None, 9: "x " * 60_000, -4: "", 12: "same", 13: "same"}
    (spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], SCHEMA).repartition(3)
     .write.parquet(f"{tmp_path}/documents.parquet"))
    found = {r.doc_id: r for r in queries.token_file_digests(spark, str(tmp_path)).collect()}
    assert found.keys() == texts.keys()
    start = 0
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_absent_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "no id", "", 1), (2, "two", "", 1), (2, "two", "", 1)], SCHEMA)
    files = token_files.write_token_files(docs, run_folder(spark, "token-test"), tokenizer_file())
    asked = spark.createDataFrame([(i,) for i in [None, 2, 2, 3, *range(100, 400)]], "doc_id long")
    found = sorted(token_files.read_tokens(files, asked).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, len(r.payload)) for r in found] == [(None, 0, 8), (2, 2, 4)]
    wide = token_files.write_token_files(docs, run_folder(spark, "token-test"), tokenizer_file(), end_id=1 << 20)
    assert [r.payload[-4:] for r in token_files.read_tokens(wide, asked).collect()] == [(1 << 20).to_bytes(4, "little")] * 2


def test_empty_table(spark):
    files = token_files.write_token_files(spark.createDataFrame([], SCHEMA), run_folder(spark, "token-test"), tokenizer_file())
    assert token_files.read_tokens(files, spark.createDataFrame([(1,)], "doc_id long")).collect() == []
