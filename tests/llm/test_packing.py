"""Packing against the exact optimum and a plain best-fit, on made-up lengths and texts."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkyard.llm import packing


def plain_best_fit(lengths, capacity):
    left, out = [], []
    for size in lengths:
        fits = [(room, i) for i, room in enumerate(left) if room >= size]
        at = min(fits)[1] if fits else len(left)
        if not fits:
            left.append(capacity)
        left[at] -= size
        out.append(at)
    return out, len(left)


def fewest(lengths, capacity):
    """The least number of bins, by trying every way."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for k in {b: k for k, b in enumerate(bins) if b + lengths[i] <= capacity}.values():
            place(i + 1, [*bins[:k], bins[k] + lengths[i], *bins[k + 1:]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_bounds_and_best_fit(seed):
    draw = random.Random(seed)
    lengths = sorted((draw.randint(1, 20) for _ in range(9)), reverse=True)
    optimum = fewest(lengths, 20)
    assert packing.least_sequences(np.array(lengths), 20) <= optimum
    many = sorted((draw.randint(1, draw.choice([20, 9])) for _ in range(300)), reverse=True)
    for sizes in (lengths, many):
        found = packing.best_fit_decreasing(np.array(sizes), 20)
        assert np.bincount(found, sizes).max() <= 20 and found.max() + 1 == plain_best_fit(sizes, 20)[1]


def test_bound_sees_more_than_the_volume():
    assert packing.least_sequences(np.array([11] * 6), 20) == 6
    assert packing.least_sequences(np.array([7] * 9), 20) == 5


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("dealt", [1 << 14, 40])
def test_every_token_has_one_place(spark, tokenizer_file, dealt):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \n", *(" ".join(word() for _ in range(draw.choice([3, 30, 90, 400]))) for _ in range(300))]
    rows = [*enumerate(texts), (None, texts[5]), (5, texts[5]), (5, texts[5])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash"))
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = packing.token_pieces(table, file.read(), capacity=128)
    places = packing.pack_pieces(pieces, 128, dealt)
    found = places.toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = []
    for doc, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(doc if doc is not None else -1, k, 128 * k, len(ids[128 * k:128 * k + 128]),
                  zlib.crc32(np.array(ids[128 * k:128 * k + 128], "<u4").tobytes())) for k in range(-(-len(ids) // 128))]
    own = found.fillna({"doc_id": -1})[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(int)
    assert sorted(map(tuple, own.to_numpy().tolist())) == sorted(want)
    for _, group in found.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == [0, *group["length"].cumsum()[:-1]] and group["length"].sum() <= 128
    best = packing.least_sequences(found["length"].to_numpy(), 128)
    assert found["sequence_id"].nunique() <= best * (1.02 if dealt == 40 else 1) + 1
    if dealt == 40:
        by_id = {r.sequence_id: np.frombuffer(bytes(r.ids), "<u4") for r in packing.sequences(pieces, places).collect()}
        for r in found.itertuples():
            part = by_id[r.sequence_id][r.offset:r.offset + r.length]
            assert zlib.crc32(part.tobytes()) == r.ids_crc32


def test_an_exchange_that_needs_no_more_room(spark):
    lengths = [65] * 50 + [63] * 50 + [1] * 7  # made up: halves that only fit together
    rows = [(i, i, 0, 0, n, 0) for i, n in enumerate(lengths)]
    places = packing.pack_pieces(spark.createDataFrame(rows, packing.PIECES), 128, 30)
    assert places.count() == len(rows) and places.select("sequence_id").distinct().count() <= 52


def test_no_documents(spark, tokenizer_file):
    table = spark.createDataFrame([], "doc_id long, text string")
    with open(tokenizer_file, encoding="utf-8") as file:
        assert packing.pack_pieces(packing.token_pieces(table, file.read())).count() == 0
