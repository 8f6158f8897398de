import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkyard.llm.token_files import WordEncoder, frame, read_token_digests, unframe, write_documents
from sparkyard.llm.words import byte_runs

# Made up for the test: control strings, odd spaces, accents, case and very long words.
TEXTS = ["One two, two! it's THREE 42", None, "", " \t\n", "a b c d e\x1cf", "x<|endoftext|>y <|startoftext|>",
         "été ́ ΣΑΣ \U0001f600中文", "w" * 5000, "One two, two! it's THREE 42"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_words_give_the_ids_of_whole_texts(tokenizer):
    import pyarrow as pa

    encoder = WordEncoder(tokenizer)
    found = [ids.tolist() for _ in range(2) for _, data, offsets in byte_runs(pa.array(TEXTS), 40)
             for ids in encoder.encode(data, offsets)]
    assert found == 2 * [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_files_read_back_in_order(spark, tokenizer):
    ids = [5, None, 3, 9, 8, 7, 6, 1, 5]
    docs = spark.createDataFrame(list(zip(ids, TEXTS, TEXTS)), "doc_id long, text string, start string")
    found = read_token_digests(write_documents(docs)).orderBy("start").toPandas()
    whole = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in TEXTS]
    order = sorted(range(len(ids)), key=lambda i: -1 if ids[i] is None else ids[i])
    assert [None if np.isnan(i) else int(i) for i in found["doc_id"]] == [ids[i] for i in order]
    assert found["n_tokens"].tolist() == [len(whole[i]) for i in order]
    assert found["start"].tolist() == np.cumsum([0, *(len(whole[i]) for i in order)])[:-1].tolist()
    assert found["ids_crc32"].tolist() == [zlib.crc32(whole[i].tobytes()) for i in order]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").withColumn("n", F.lit(1))
    assert read_token_digests(write_documents(docs)).count() == 0


def test_damaged_record_is_noticed():
    record = bytearray(frame(b"abcdefgh"))
    assert unframe(bytes(record)) == b"abcdefgh"
    record[14] ^= 1
    with pytest.raises(ValueError):
        unframe(bytes(record))
