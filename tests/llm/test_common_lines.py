"""Lines shared by many documents, against a plain count, on small made-up rows."""

import hashlib
from collections import Counter

import numpy as np

from grovecart.llm import common_lines
from grovecart.llm.perfect_hash import PerfectHash


def key(line):
    return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})


def plain(texts, min_docs):
    """Every text without its common lines, with both counts."""
    split = [(t or "").split("\n") for t in texts]
    docs = Counter(k for lines in split for k in {key(x) for x in lines} - {""})
    kept = [[x for x in lines if docs[key(x)] < min_docs] for lines in split]
    return [(len(a), len(a) - len(b), None if t is None else "\n".join(b)) for t, a, b in zip(texts, split, kept)]


TEXTS = [
    None, "", "\n", " \t\n\v\f", "Home | Contact\nA text.\n\n HOME | contact\t\r\nend", "home | contact", "home | contact\nhome | contact",
    "É\nown line", "é\nown line 2", "É", "x\n" * 500 + "home | contact ", "one very long line " * 4000, "\u00a0home | contact",
] + ["same text\nÉ"] * 3


def test_lines_go_as_in_a_plain_count(spark):
    data = [(k, t, "own", 5) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(data, "id int, text string, line string, n_lines int").repartition(3)
    for min_docs in (1, 3, 4, 100):
        found = common_lines.without_common_lines(docs, min_docs)
        assert found.columns == ["id", "text", "line", "n_lines", "n_dropped"]
        rows = found.orderBy("id").collect()
        assert [(r.n_lines, r.n_dropped, r.text) for r in rows] == plain(TEXTS, min_docs)
        assert {r.line for r in rows} == {"own"}


def test_an_empty_table_gives_an_empty_table(spark):
    assert common_lines.without_common_lines(spark.createDataFrame([], "text string")).collect() == []


def test_many_shards_and_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(common_lines, "SHARD_LINES", 4)
    monkeypatch.setattr(common_lines, "BLOCK_DOCS", 2)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").coalesce(1)
    rows = common_lines.without_common_lines(docs, 3).orderBy("id").collect()
    assert [(r.n_lines, r.n_dropped, r.text) for r in rows] == plain(TEXTS, 3)


def test_an_index_serves_other_documents(spark):
    blocks = common_lines.numbered_blocks(spark.createDataFrame([("a\nb",), ("a",), ("c\na",)], "text string"))
    index, _ = common_lines.build_index(blocks)
    later = common_lines.block_lines(common_lines.numbered_blocks(spark.createDataFrame([("A\nb\nnew",)], "text string")))
    assert [bytes(r.line) for r in common_lines.common_lines(later, index, 3).collect()] == [common_lines.line_key(b"a")]


def test_documents_table_has_the_same_lines_left(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = [(r.doc_id, n, gone, hashlib.sha256((t or "").encode()).hexdigest()) for r, (n, gone, t) in zip(rows, plain([r.text for r in rows], 10))]
    assert sorted(map(tuple, common_lines.documents_without_common_lines(spark, odd).collect())) == sorted(expected)


def test_perfect_hash_gives_each_key_its_own_place():
    first = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    first[1000:2000] = 7  # the second half still tells them apart
    second = np.arange(5000, dtype=np.uint64)
    places = PerfectHash.build(first, second)
    assert sorted(places.places(first, second)) == list(range(5000))
    assert len(places.bits) < 6 * 5000
