"""Operators on documents, on small made-up rows with nulls, repeats and extra columns."""

import hashlib
import math
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from grovecart.llm import contamination, language, near_duplicates, packing, quality_rules, quality_trees, repeated_passages
from grovecart.llm.textblocks import blocks
from grovecart.llm.tokens import tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, k1 int, words string"
PROSE = " ".join(f"word{k % 37}x{k * k % 91} of the{k % 11}" for k in range(120))


def rows(*texts, lang="en"):
    return [(k, t, lang, "s", len(t) if t is not None else None, 7, "own") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and white texts, copies, a repeated row, a near copy and a long text."""
    near = PROSE.replace("word5x", "other", 1)
    data = rows(None, "", " \n\t", PROSE, PROSE, near, "short text", "a " * 3000, "Ünï ćödé — 漢字 " * 30, "1234 !!! 56")
    data += [data[3], (None, PROSE + " tail", None, None, None, None, None), (3, "same id, other text", "en", "s", 0, 7, "own")]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, 0) for k in range(12)] + [(None, 1, 0), (3, None, 1)], "doc_id bigint, quality int, toxic int")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_rules_count_like_a_plain_loop(docs, labels):
    found = quality_rules.judge(docs, quality_rules.train(docs, labels)).collect()
    texts = [r.text for r in docs.collect()]
    expected = []
    for text in texts:
        words = words_of(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 8)} if len(words) < 2000 else set(range(3000))
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected.append((len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)))
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == expected
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)


def test_quality_scores_are_probabilities_for_every_row(docs, labels):
    found = quality_trees.score(docs, quality_trees.train(docs, labels)).collect()
    assert len(found) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    nothing = quality_trees.train(docs.limit(0), labels)
    assert {r.score for r in quality_trees.score(docs, nothing).collect()} == {0.5}


def test_quality_models_hold_on_rows_they_never_saw(spark, sf001):
    found = quality_trees.document_quality_scores(spark, sf001).where("held_out")
    joined = found.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert joined.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_language_is_learned_from_texts_alone(spark, sf001, docs):
    found = language.document_languages(spark, sf001).where("held_out")
    joined = found.join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("lang IS NOT NULL")
    right = joined.groupBy("lang").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")).alias("share")).collect()
    assert len(right) == 4 and all(r.share > 0.95 for r in right)
    own = language.identify(docs, language.train(docs))
    assert own.columns == [*docs.columns, "lang_pred", "lang_score", "lang_bits"]
    assert [r.lang_pred for r in own.collect()][:3] == ["und"] * 3
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_costs_are_those_of_a_plain_context_tree():
    learned = {"aa": [b"abab abba", b"aab"], "zz": [b"zyx zyx"]}
    texts, labels = zip(*((t.decode(), k) for k, own in learned.items() for t in own))
    costs = language.freeze(pa.array(texts), list(labels))

    def bits(name, context, byte):
        if context is None:
            return 8
        stream = [b"\n\n\n" + t + b"\n" for t in learned[name]]
        size = len(context)
        after = [s[k] for s in [b"".join(stream)] for k in range(3, len(s)) if s[k - size : k] == context]
        shorter = context[1:] if context else None
        if not after:
            return bits(name, shorter, byte)
        total = len(after) + len(set(after))
        return math.log2(total / after.count(byte)) if byte in after else math.log2(total / len(set(after))) + bits(name, shorter, byte)

    asked = ["abba zyx", "", "a", "\n", "é?", "zz"]
    for block in blocks(pa.array(asked)):
        for text, found in zip(asked, costs.lengths(block)):
            data = b"\n\n\n" + text.encode()
            for name, total in zip(costs.languages, found):
                assert total == pytest.approx(sum(bits(name, data[k - 3 : k], data[k]) for k in range(3, len(data))), rel=1e-5)


def test_packing_gives_back_every_id_once(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    special = docs.union(docs.limit(1).withColumn("text", F.lit("A<|endoftext|>b, don't. <|ENDOFTEXT|>")))
    pieces = packing.pack(special, tokenizer_path(), capacity=64).collect()
    expected = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in special.collect())
    streams, lengths = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        lengths[p.sequence_id] = p.offset + p.length
    assert max(lengths.values()) <= 64
    assert sum(p.length for p in pieces) == sum(map(len, expected))
    by_id = {r.doc_id: r.text for r in special.where("doc_id in (5, 7, 8)").collect()}
    for p in pieces:
        streams.setdefault((p.doc_id, p.doc_tokens), {})[p.start] = p.ids
    for doc_id, text in by_id.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        joined = b"".join(v for _, v in sorted(streams[doc_id, len(ids)].items()))
        assert zlib.crc32(joined) == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_near_duplicates_like_all_pairs(docs):
    found = near_duplicates.group_near_duplicates(docs, shingle_words=4).collect()
    data = [(r.doc_id, words_of(r.text)) for r in docs.collect()]
    sets = [{" ".join(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for _, w in data]
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    smallest = [min((data[j][0] for j in range(len(sets)) if root[j] == root[k] and data[j][0] is not None), default=None) for k in range(len(sets))]
    key = str
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=key) == sorted(
        ((d[0], len(s), c) for d, s, c in zip(data, sets, smallest)), key=key
    )
    kept = near_duplicates.without_near_duplicates(docs, 4).collect()
    assert len(kept) == len({r for r, s in zip(root, sets) if s}) + sum(not s for s in sets)


@pytest.mark.parametrize("own_words", [14, 0])
def test_pages_of_one_template_meet_in_small_tasks(spark, monkeypatch, own_words):
    """Made-up pages that share a template: with own words or with paragraphs from a pool, mostly unlike each other."""
    template = [f"menu{k}" for k in range(60)]
    texts = []
    for k in range(240):
        pool = [f"pool{p}x{w}" for p in range(8) if k >> p & 1 for w in range(8)]
        texts.append(" ".join([*template, *([f"own{k}x{w}" for w in range(own_words)] or pool)]))
    texts += [t + " tail" for t in texts[5:230:25]]
    compare, most = near_duplicates.link, 100

    def bounded(group, similar):
        assert len(group) <= most, f"{len(group)} sets in one task"
        return compare(group, similar)

    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 25)
    monkeypatch.setattr(near_duplicates, "link", bounded)
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), 4, 85)
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if root[a] != root[b] and 100 * len(x & sets[b]) >= 85 * len(x | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(root))
    assert len(set(root)) < len(texts)


@pytest.mark.parametrize("together", [4000, 3])
def test_repeated_passages_like_a_plain_search(docs, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "SORTED_STRETCHES", together)
    found = {r.kept_sha: r for r in repeated_passages.remove_repeated_passages(docs, 40).withColumn("kept_sha", F.sha2("kept", 256)).collect()}
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen = {}
    for text in texts:
        for k in range(len(text) - 39):
            seen[text[k : k + 40]] = seen.get(text[k : k + 40], 0) + 1
    expected = set()
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 39):
            if seen[text[k : k + 40]] > 1:
                gone[k : k + 40] = b"\1" * 40
        left = bytes(b for b, g in zip(text, gone) if not g)
        expected.add((len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest()))
    rows_ = repeated_passages.remove_repeated_passages(docs, 40).withColumn("sha", F.sha2("kept", 256)).collect()
    assert {(r.n_bytes, r.n_removed, r.n_spans, r.sha) for r in rows_} == expected
    assert found
    left = repeated_passages.without_repeated_passages(docs, 40)
    assert left.columns == docs.columns and "short text" in {r.text for r in left.collect()}


def test_uniform_and_periodic_texts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 700)  # texts of more than 1400 bytes are taken in parts
    rng = random.Random(2)
    noise = "".join(rng.choices("abcdefgh ", k=3000))
    texts = ["x" * 3000, "x" * 40, "y" * 39, "-" + "x" * 40 + "+", "ab" * 900 + noise[:50], noise + noise[500:560], noise[2000:2045], "x" * 900]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame([(t,) for t in texts], "text string"), 40)
    seen = {}
    for text in texts:
        for k in range(len(text) - 39):
            seen[text[k : k + 40]] = seen.get(text[k : k + 40], 0) + 1
    expected = []
    for text in texts:
        gone = {j for k in range(len(text) - 39) if seen[text[k : k + 40]] > 1 for j in range(k, k + 40)}
        expected.append((len(text), len(gone), "".join(c for k, c in enumerate(text) if k not in gone)))
    assert sorted((r.n_bytes, r.n_removed, r.kept.decode()) for r in found.collect()) == sorted(expected)


def test_a_long_run_of_one_letter_is_cut_in_bounded_memory(spark):
    texts = spark.createDataFrame([(1,), (2,)], "id int").selectExpr("IF(id = 1, repeat('x', 20000000), concat('start ', repeat('x', 200))) AS text")
    found = repeated_passages.remove_repeated_passages(texts).select("n_bytes", "n_removed", "n_spans", F.length("kept")).collect()
    assert sorted(map(tuple, found)) == [(206, 200, 1, 6), (20000000, 20000000, 1, 0)]


def test_benchmark_passages(spark, docs):
    items = [(1, " ".join(PROSE.split()[10:40])), (2, "SHORT, text!"), (3, None), (None, "漢字"), (4, "never found here"), (2, "SHORT, text!")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.n_words): r for r in contamination.find_passages(docs, benchmark).collect()}
    prose = found[4, 360]
    assert (prose.n_hit, prose.exact_items) == (30, ["1"])
    assert found[6, 2].exact_items == ["2"] and found[6, 2].n_hit == 2
    assert found[8, 120].exact_items == ["null"] and found[8, 120].n_hit == 30
    assert found[0, 0].n_hit == 0
    assert contamination.find_passages(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_changed_benchmark_passages_are_near(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)]
    item = " ".join(rng.sample(vocabulary, 13))
    longer = " ".join(rng.sample(vocabulary, 20))
    texts, expected = [], []
    for name, passage in (("1", item), ("2", longer)):
        own = passage.split()
        for k in range(len(own)):
            changes = [own[:k] + ["changed"] + own[k + 1 :], own[:k] + ["added"] + own[k:], own[:k] + own[k + 1 :]]
            for changed in changes:
                around = [rng.sample(vocabulary, 30) for _ in range(2)]
                texts.append(" ".join([*around[0], *changed, *around[1]]))
                expected.append(name)
    texts += [" ".join(rng.sample(vocabulary, 60)) for _ in range(50)]
    benchmark = spark.createDataFrame([(1, item), (2, longer)], "item_id int, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = [r for r in contamination.find_passages(docs, benchmark).orderBy("id").collect()]
    for r, name in zip(found, expected):
        assert name in r.near_items + r.exact_items, r
    assert not any(r.near_items + r.exact_items for r in found[len(expected) :])


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab" if k % 2 else "abcdefgh") for _ in range(rng.randint(0, 40))) for k in range(60)]
    items = [" ".join(rng.choice("ab" if k % 2 else "abcdefgh") for _ in range(rng.randint(1, 7))) for k in range(12)]
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(items)], "item_id int, text string")
    found = contamination.find_passages(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), benchmark, 4).orderBy("id").collect()
    for r in found:
        own, hit, names = r.text.split(), set(), set()
        for name, item in enumerate(items):
            item = item.split()
            width = min(4, len(item))
            windows = {tuple(item[k : k + width]) for k in range(len(item) - width + 1)}
            for k in range(len(own) - width + 1):
                if tuple(own[k : k + width]) in windows:
                    hit |= set(range(k, k + width))
                    names.add(str(name))
        assert (r.n_words, r.n_hit, r.exact_items) == (len(own), len(hit), sorted(names))


def test_empty_tables_pass_every_stage(spark, docs, sf0001):
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs.limit(0), sf0001)
        assert out.count() == 0, name
        assert name == "packing" or out.columns == docs.columns


def test_texts_that_fit_no_language_are_rejected(spark, docs, sf0001):
    known = docs.where("doc_id <> 8").withColumn("lang", F.when(F.length("text") > 100, "en"))
    foreign = known.limit(1).select(F.lit(77).cast("bigint").alias("doc_id"), F.lit("漢字仮名交じり文の例").alias("text"), F.lit(None).cast("string").alias("lang"), *known.columns[3:])
    both = known.union(foreign).cache()
    kept = corpus_pipeline.known_languages(spark, both, sf0001)
    assert kept.columns == docs.columns
    assert 77 not in {r.doc_id for r in kept.collect()}
    assert kept.count() == both.where(r"text RLIKE '\\p{L}'").count() - 1
    assert corpus_pipeline.known_languages(spark, both, sf0001, ("de",)).count() == 0


def test_finished_stages_are_not_run_again(spark, docs, scratch, monkeypatch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    ran = []

    def stage(name, fails=False):
        def run(spark, docs, sf_dir):
            ran.append(name)
            if fails and ran.count(name) == 1:
                raise RuntimeError("an executor was lost")
            return docs.where("doc_id > 2")
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two", fails=True), stage("three")])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, scratch, f"{scratch}/out")
    assert corpus_pipeline.run(spark, scratch, f"{scratch}/out").count() == docs.where("doc_id > 2").count()
    assert ran == ["one", "two", "two", "three"]


def test_stages_keep_clean_documents_and_columns(spark, docs, sf0001):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, sf0001).collect(), docs.schema)
        assert "short text" in {r.text for r in kept.collect()}
    assert os.path.exists(tokenizer_path()) and corpus_pipeline.packed_sequences(spark, kept, sf0001).count() > 0
