import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from changeloom.llm import packing, planes, sharding
from changeloom.llm.tokens import TextEncoder, encode_documents

TEXTS = ["", None, " ", "two  blanks", "a\tb", "Plain words, and a stop.", "line\nline", "<|endoftext|>", "é" * 9, "x " * 3000]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    encoder = TextEncoder(tokenizer(name))
    for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
        assert ids.tolist() == encoder._plain([text or ""])[0]


def fewest_bins(sizes, capacity):
    for n in range(1, len(sizes) + 1):
        for where in itertools.product(range(n), repeat=len(sizes)):
            if all(sum(s for s, w in zip(sizes, where) if w == b) <= capacity for b in range(n)):
                return n


def test_small_packings_are_optimal():
    pick = random.Random(3)
    for _ in range(40):
        sizes = [pick.randint(2, 10) for _ in range(6)]
        packed = packing.pack_lengths(Counter(sizes), 12)
        assert Counter(s for f, n in packed for s, c in f.items() for _ in range(c * n)) == Counter(sizes)
        assert sum(n for _, n in packed) == fewest_bins(sizes, 12)


def documents(spark):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(3, TEXTS[3]), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_sequences_have_no_gaps_and_every_id_once(spark):
    docs = documents(spark)
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 1024, with_ids=True).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence["length"].cumsum() - sequence["length"] == sequence["offset"]).all()
        assert sequence["length"].sum() <= 1024
    own = rows[rows.doc_id == 9].sort_values("start")
    assert b"".join(own["ids"]) == encode_documents(tokenizer("byte_bpe_50k.json"), [TEXTS[9]])[0].tobytes()
    assert rows["length"].sum() == sum(map(len, encode_documents(tokenizer("byte_bpe_50k.json"),
                                                                 [r.text for r in docs.collect()])))


@pytest.mark.parametrize("bits", [False, True])
def test_stored_ids_read_back(spark, scratch, bits):
    ids = np.random.default_rng(1).integers(1 << 32, size=1001).astype("<u4")
    assert (planes.from_planes(planes.to_planes(ids, bits), len(ids)) == ids).all()
    docs = documents(spark)
    planes.write_ids(docs, f"{scratch}/ids", tokenizer("word_bpe_49k.json"), chunk_ids=100, bits=bits)
    rows = planes.read_documents(spark, f"{scratch}/ids").orderBy("start").collect()
    want = Counter(i.tobytes() for i in encode_documents(tokenizer("word_bpe_49k.json"),
                                                         [r.text for r in docs.collect()]))
    assert Counter(bytes(r.ids) for r in rows) == want
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in rows)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(k, f"text {k % 70} " + "x" * (k % 70)) for k in range(400)] + [(500, None), (501, "")]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas()
    loads = found.groupby("shard")["size"].sum()
    assert len(found) == 402 and loads.max() - loads.min() <= found["size"].max() * 6
    assert found.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert sharding.shard_documents(none).count() == 0
    planes.write_ids(none, f"{scratch}/ids", tokenizer("word_bpe_49k.json"))
    assert planes.read_documents(spark, f"{scratch}/ids").count() == 0
