"""Each step of the corpus pipeline on small made-up documents, also without ids or with repeated ones."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(n))


@pytest.fixture(scope="module")
def documents():
    near = prose(1)
    texts = [(1, near), (None, near + " end"), (None, "start " + near), (None, prose(2)), (7, prose(3)), (7, prose(4)), (8, prose(5)), (8, prose(5)), (9, None), (None, "")]
    return [(i, text, "en", "s", len(text or "")) for i, text in texts]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")


def test_one_of_each_class_stays(spark, documents):
    near = {text for _, text, *_ in documents[:3]}
    kept = [tuple(r) for r in pipeline.drop_near_copies(spark, frame(spark, documents), "").collect()]
    assert len([r for r in kept if r[1] in near]) == 1
    assert Counter(r for r in kept if r[1] not in near) == Counter(set(documents[3:]))


def test_rows_of_one_id_are_mixed_apart(spark):
    rows = [(i % 5 or None, prose(i, 50), "en", f"s{i % 2}", 0) for i in range(200)]
    mixed = Counter(tuple(r) for r in pipeline.mix(spark, frame(spark, rows), "").collect())
    assert set(mixed) <= set(rows) and set(mixed.values()) <= {1, 2}
    # 150% of all words: one source is taken twice, the other as often as is left.
    sizes = Counter()
    for row, n in mixed.items():
        sizes[row[3]] += 50 * n
    assert sizes == {"s0": 10_000, "s1": 5_000}


def test_toxic_and_contaminated_documents_go(spark, tmp_path):
    folder = str(tmp_path)
    docs = [(i, f"{prose(i)} {'grobnik zlodar' if i % 3 == 0 else ''} {prose(900, 12) if i % 10 == 1 else ''}", "en", "s", 0) for i in range(300)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 12))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert {r.doc_id for r in pipeline.drop_toxic(spark, frame(spark, docs), folder).collect()} == {i for i in range(300) if i % 3}
    assert {r.doc_id for r in pipeline.drop_contaminated(spark, frame(spark, docs), folder).collect()} == {i for i in range(300) if i % 10 != 1}


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, step in pipeline.STAGES:
        assert step(spark, frame(spark, []), str(tmp_path)).count() == 0, name
