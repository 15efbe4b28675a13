"""Packing, hard negatives and ranked search against plain versions, on small rows with odd ones among them."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickbeam.llm.negatives import mine_hard_negatives, strassen
from clickbeam.llm.packing import binary_pieces, pack_documents, store_sequences
from clickbeam.llm.ranking import rank_documents
from clickbeam.llm.tiles import exact_product

ROWS = "vec_id long, embedding array<float>, label int, anchor string, rank int"
TEXTS = "doc_id long, text string, block string, score long"


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (8, 64, 33), (2, 1, 9)])
@pytest.mark.parametrize("size", [9, 2**40])
def test_products_are_exact(shape, size):
    rng = np.random.default_rng(3)
    a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
    wanted = (a.astype(object) @ b.astype(object) + 2**63) % 2**64 - 2**63
    for found in (exact_product(a, b), *(strassen(a, b, levels) for levels in range(4))):
        assert found.tolist() == wanted.tolist()


def plain_negatives(rows, positives=5, negatives=10):
    """Every anchor against every row."""
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if anchor % 100:
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, kind) for i, kind, v in usable]
        mine = sorted(x for x in scored if x[2] == label and x[1] != anchor)[:positives]
        for score, positive, _ in mine:
            window = sorted(x for x in scored if x[2] != label and -30 * score <= -100 * x[0] <= -90 * score)[:negatives]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: one third are copies of one, some are odd."""
    rng = random.Random(5)
    draw = lambda n=9: [rng.gauss(0.1, 0.3) for _ in range(n)]
    common = draw()
    rows = [(i, common if i % 3 == 0 else draw(), rng.choice([0, 0, 0, 1, 2])) for i in range(700)]
    odd = [None, [], draw(4), draw(12), [None, *draw(8)], [float("nan"), *draw(8)], [float("inf"), *draw(8)], [0.0] * 9]
    rows += [(700 + i, v, i % 2) for i, v in enumerate(odd)]
    return [*rows, (900, draw(), None), (None, common, 0), (1000, draw(), 7), (1100, [-x for x in common], 0)]


@pytest.mark.parametrize("block", [3, 8192])
def test_hard_negatives(spark, vectors, block):
    rows = spark.createDataFrame([(*x, "x", 1) for x in vectors], ROWS).repartition(3)
    found = mine_hard_negatives(rows, F.col("vec_id") % 100 == 0, block_anchors=block)
    assert sorted(map(tuple, found.collect())) == plain_negatives(vectors)


def test_hard_negatives_of_repeated_anchors_and_empty_tables(spark, vectors):
    rows = spark.createDataFrame([(*x, "x", 1) for x in vectors[:120]], ROWS)
    once, twice = (mine_hard_negatives(x, F.col("vec_id") == 100, positives=1).where("positive_score > 0").count()
                   for x in (rows, rows.union(rows.where("vec_id = 100"))))
    assert twice == 2 * once > 0
    empty = mine_hard_negatives(rows.limit(0), F.col("vec_id") % 100 == 0)
    assert empty.count() == 0 and empty.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def terms(text):
    lowered = "".join(x.lower() if x.isascii() else x for x in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(items, docs, top=10):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    held = Counter(t for _, c in counted for t in c)
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counted:
            score = 0
            for term in terms(text):
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                    score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * (100 - 75 + 75 * c.total() * n_docs // n_terms)))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, x[3], -x[0]) for rank, x in enumerate(sorted(scored)[:top], 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, very long and very short ones, upper case, nulls and repeated ids."""
    rng = random.Random(2)
    vocabulary = ["Ka", "lo", "mé", "É", "42", "zu", "tin", "MOR", "sel", "über", "x1", "日本"]
    prose = lambda n: rng.choice([" ", "-", "\n", "\t"]).join(rng.choice(vocabulary[:rng.randint(2, 12)]) for _ in range(n))
    copy = prose(30)
    out = [copy if i % 3 == 0 else prose(rng.randint(1, 90)) for i in range(90)] + ["", None, "!!", prose(30_000), "lo", "rare"]
    return [*enumerate(out), (None, copy), (None, "rare"), (4, out[4]), (7, "other text")]


@pytest.mark.parametrize("block", [20, 2_000_000])
def test_ranked_documents(spark, texts, block):
    items = [(1, "ka lo lo mé"), (2, "rare Über 42"), (2, "tin"), (3, None), (4, ""), (5, "unknown"), (None, "sel zu"), (6, "ka " * 500 + "mor")]
    docs = spark.createDataFrame([(*x, "x", 1) for x in texts], TEXTS).repartition(3)
    found = rank_documents(spark.createDataFrame([(*x, "x", 1) for x in items], TEXTS.replace("doc_id", "item_id")), docs, block_chars=block)
    assert Counter(map(tuple, found.collect())) == plain_ranking(items, texts)


def test_ranking_of_empty_tables(spark):
    empty, one = spark.createDataFrame([], TEXTS), spark.createDataFrame([(1, "lo", "x", 1)], TEXTS)
    as_items = lambda x: x.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(as_items(one), empty).count() == 0
    assert rank_documents(as_items(empty), one).count() == 0


def test_binary_pieces():
    assert binary_pieces(11, 4) == [4, 4, 2, 1]
    assert binary_pieces(4, 4) == [4]
    for n in range(1, 300):
        cut = binary_pieces(n, 64)
        assert sum(cut) == n and cut == sorted(cut, reverse=True) and all(x & (x - 1) == 0 for x in cut)


def test_packed_documents(spark, texts, tmp_path):
    """Sequences are full, hold one document, and give back all its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["It's  we'll\tdon't", "a b  c\u000bd\u0085e", "é ́x", "ΟΔΟΣ ΣΑΣ", "<|endoftext|> a<|startoftext|>", "'S 'LL x's", "﻿a\x1cb\x00"]
    rows = [*texts, *((1000 + i, x) for i, x in enumerate(odd))]
    docs = spark.createDataFrame([(*x, "x", 1) for x in rows], TEXTS).repartition(3)
    stored = store_sequences(pack_documents(docs, path, 2, longest=64), str(tmp_path / "sequences"))
    found = stored.collect()
    assert len({r.sequence_id for r in found}) == len(found)
    assert all(r.length == len(r.ids) <= 64 and r.length & (r.length - 1) == 0 for r in found)
    assert {p.name for p in (tmp_path / "sequences").glob("length=*")} == {f"length={r.length}" for r in found}
    tokenizer, whole = Tokenizer.from_file(path), defaultdict(list)
    for i, text in rows:
        whole[i].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    for i, wanted in whole.items():
        mine = [r for r in found if r.doc_id == i]
        assert sum(r.length for r in mine) == sum(map(len, wanted))
        if len(wanted) == 1:
            assert sum((r.ids for r in sorted(mine, key=lambda r: r.start)), []) == wanted[0]
            assert {r.doc_tokens for r in mine} == {len(wanted[0])}
    assert store_sequences(pack_documents(docs.limit(0), path, 2), str(tmp_path / "none")).count() == 0
