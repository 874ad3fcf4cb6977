"""Operators that compare or count over all documents, against brute force on rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickwise.llm import bagminhash, markov_lm, sharding
from tickwise.llm import near_duplicates as near_duplicates_module
from tickwise.llm.components import connected_components
from tickwise.llm.decontamination import find_passages
from tickwise.llm.exact_duplicates import exact_duplicates
from tickwise.llm.near_duplicates import near_duplicates
from tickwise.llm.quality_rules import fit_rules

SCHEMA = "doc_id bigint, text string, id string, bucket string, run string, digest string, size string"


def rows_of(spark, texts, first=0):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y", "z", "w") for i, t in enumerate(texts, first)], SCHEMA)


def prose(draw, n):
    return ["".join(draw.choice("aeioustrnlkm") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return collections.Counter(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))) if words else collections.Counter()


def similarity(a, b):
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared) if shared else 0.0


def test_exact_duplicates(spark):
    texts = [None, "", " \n", "a b", "ab", " a\tb ", "A b", "x" * 100_000, "é", "é\x0b", "a b"] + ["hot copy"] * 400
    got = exact_duplicates(rows_of(spark, texts).repartition(40)).collect()
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[ \t-\r]", "", t or "")].append(i)
    want = {}
    for dense, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        want |= {i: (i, keep, len(ids), i == keep, hashlib.sha256(dense.encode()).hexdigest()) for i in ids}
    assert sorted(map(tuple, got)) == sorted(want.values())
    assert exact_duplicates(rows_of(spark, [])).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", "...", "one two", "One, two!", "two one"]
    for _ in range(12):
        base = prose(draw, draw.randint(30, 300))
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 6)):  # copies with words replaced, at the end and within
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy + prose(draw, draw.randint(0, 3))))
    texts += ["again and again " * 400, "again and again " * 340, "again and again " * 100]  # the same words, other multisets
    bags = [shingles(t) for t in texts]
    parent = list(range(len(texts)))
    close = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if similarity(bags[i], bags[j]) >= 0.8]
    for _ in texts:
        for i, j in close:
            parent[i] = parent[j] = min(parent[i], parent[j])
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(rows_of(spark, texts)).collect()}
    assert got == dict(enumerate(parent))


def test_near_duplicates_beyond_the_hubs(spark):
    """Many texts that each resemble only a few others, yet meet in the same buckets."""
    draw = random.Random(3)
    words = prose(draw, 700)
    texts = [" ".join(words[at: at + 90]) for at in sorted(draw.sample(range(600), 110))]
    core = prose(draw, 100)
    for _ in range(60):
        copy = list(core)
        for _ in range(draw.randint(1, 6)):
            copy[draw.randrange(100)] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(["over", "and", "over", "again"] * n) for n in range(20, 60, 3)]
    bags = [shingles(t) for t in texts]
    close = {(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if similarity(bags[i], bags[j]) >= 0.8}
    rows = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    apart = rows.mapInArrow(near_duplicates_module._bags, "id bigint, bag binary").select("id", F.col("id").alias("class"), "bag")
    found = {tuple(r) for r in near_duplicates_module._rare_pairs(apart, 0.8).collect()}
    assert close and close <= found  # no link is missing,
    assert len(found) < math.comb(len(texts), 2) / 10  # and few other pairs are compared

    parent = list(range(len(texts)))
    for _ in texts:
        for i, j in close:
            parent[i] = parent[j] = min(parent[i], parent[j])
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(rows_of(spark, texts)).collect()} == dict(enumerate(parent))


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(rows_of(spark, [])).count() == 0
    same = "the very same words in every row of this table"
    rows = rows_of(spark, [same] * 300).union(rows_of(spark, [same] * 3)).union(
        spark.createDataFrame([(None, same, *[None] * 5)], SCHEMA))
    got = near_duplicates(rows).collect()
    assert len(got) == 304 and all(r["class_id"] == (None if r["doc_id"] is None else 0) for r in got)


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(0)
    a, b = draw.integers(1, 40, 300), draw.integers(1, 40, 300)
    shingle = draw.integers(0, 1 << 52, 300).astype(np.uint64)
    row = np.repeat([0, 1], 300)
    signs = bagminhash.signatures(2, row, np.tile(shingle, 2), np.concatenate([a, b]), components=4000)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signs[0] == signs[1]).mean() - want) < 0.03


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(300, 300)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 200)}


def test_benchmark_passages(spark):
    draw = random.Random(4)
    items = [" ".join(prose(draw, n)) for n in (14, 14, 30, 57, 57, 200)] + [None, "too short", ""]
    docs = [None, "", "a b", "Too short!", "Not too short", "too, short. too"]
    for item in items[:6]:
        words = item.split()
        docs += [" ".join(prose(draw, 50) + words + prose(draw, 40)), item.upper().replace(" ", ", "), " ".join(words[:-1]),
                 " ".join(prose(draw, 9) + words[: len(words) // 2] + prose(draw, 9))]
    long = items[5].split()
    long[100] = "changed"
    docs += [" ".join(prose(draw, 3000) + long + prose(draw, 3000)), " ".join(prose(draw, 500))]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id int, text string, doc_id string")
    got = {(r["doc_id"], r["item_id"]): r for r in find_passages(rows_of(spark, docs), benchmark).collect()}

    def best(doc, item):
        words, bag = re.findall(r"\w+", (doc or "").lower()), shingles(item)
        n = len((item or "").split())
        if n < 5 or len(words) < 5:
            return float(0 < n < 5 and words == (item or "").lower().split())
        return max(similarity(shingles(" ".join(words[i: i + n])), bag) for i in range(max(1, len(words) - n + 1)))

    want = {(i, j): s for i, d in enumerate(docs) for j, t in enumerate(items) if (s := best(d, t)) >= 0.8}
    assert got.keys() == want.keys() and all(got[k]["similarity"] == pytest.approx(want[k]) for k in want)
    assert find_passages(rows_of(spark, docs), benchmark.limit(0)).count() == 0


def test_language_model(spark):
    draw = random.Random(6)
    tongues = [prose(draw, 60) for _ in range(2)]
    texts = [" ".join(draw.choice(tongues[i % 2]) for _ in range(draw.randint(1, 150))) for i in range(300)]
    texts += [None, "", "Never\x0bSeen", texts[0].upper(), "long " * 20_000]
    held = lambda i: i % 5 == 1
    rows = rows_of(spark, texts)
    got = {r["doc_id"]: r for r in markov_lm.score_texts(rows, F.col("doc_id") % 5 == 1).collect()}
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    tokens = [re.findall("[^ \t-\r]+", (t or "").translate(lower)) + [None] for t in texts]
    count = collections.Counter(w for i, t in enumerate(tokens) if not held(i) for w in t)
    for i, t in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.5) / (count.total() + 0.5 * (len(count) + 1))) for w in t)
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held(i), len(t), sum(w in count for w in t), count.total())
        assert r["base_score"] == pytest.approx(base) and math.isfinite(r["score"]) and r["score"] < 0
    unseen = [got[i] for i in range(300) if held(i)]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)  # it learns which words go together
    nothing = markov_lm.score_texts(rows.limit(2), F.lit(True)).collect()
    assert {r["n_known"] for r in nothing} == {0} and {r["base_score"] for r in nothing} == {0.0}


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(1)
    chain = markov_lm.Chain(draw.dirichlet([1, 1]), draw.dirichlet([1, 1], 2), draw.dirichlet([1] * 5, 2).T)
    seen = [np.array([0, 3, 3, 1]), np.array([2]), np.array([4, 4, 0, 1, 2, 3])]
    for text, value in zip(seen, chain.log_likelihood(seen)):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(text)):
            p = chain.initial[path[0]] * chain.emission[text[0], path[0]]
            for t in range(1, len(text)):
                p *= chain.transition[path[t - 1], path[t]] * chain.emission[text[t], path[t]]
            total += p
        assert value == pytest.approx(math.log(total))
    padded = np.full((3, 6), -1)
    for row, text in zip(padded, seen):
        row[: len(text)] = text
    counts = chain.expected(padded)
    assert counts[:2].sum() == pytest.approx(3) and counts[2:6].sum() == pytest.approx(8) and counts[6:].sum() == pytest.approx(11)


def test_shards_are_balanced(spark):
    draw = random.Random(8)
    texts = [None, "", "x" * 30_000] + [" ".join(prose(draw, draw.randint(1, 300))) for _ in range(3000)] + ["copies stay together"] * 150
    got = sharding.shard_documents(rows_of(spark, texts)).collect()
    assert len(got) == len(texts)
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
    assert len(size) == 8 and max(size.values()) < 1.01 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in got if texts[r["doc_id"]] == "copies stay together"}) == 1
    # Copies that fill the corpus are cut, so that every shard gets its part.
    hot = collections.Counter(r["shard"] for r in sharding.shard_documents(rows_of(spark, ["same"] * 4000)).collect())
    assert len(hot) == 8 and max(hot.values()) < 1.1 * min(hot.values())
    assert sharding.shard_documents(rows_of(spark, [])).count() == 0


def test_pipeline_stages_on_odd_rows(spark, data_root):
    """Repeated rows, repeated ids with different texts, rows without an id, null texts, and an empty table."""
    draw = random.Random(12)
    long = [" ".join(prose(draw, 80)) for _ in range(4)]
    docs = [(1, long[0], "a"), (1, long[0], "a"), (1, long[0], "a"), (1, long[1], "a"), (2, long[0] + " ", "b"), (None, long[2], "a"),
            (None, long[2], "a"), (None, long[0], "a"), (3, None, "a"), (4, "", "a"), (5, long[3], None), (6, long[3] + " end", "a")]
    folder = f"{data_root}/sf0.001"
    df = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    _, exact, near, leaks, tokens = (stage for _, stage in corpus_pipeline.STAGES)
    left = exact(spark, df, folder)
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [(2, long[0] + " ", "b"), (1, long[1], "a"), (None, long[2], "a"), (3, None, "a"), (5, long[3], None), (6, long[3] + " end", "a")], key=str)
    kept = near(spark, left, folder)
    assert sorted((r["doc_id"] or 0 for r in kept.collect())) == [0, 1, 2, 3, 5]
    assert leaks(spark, kept, folder).count() == 5 and tokens(spark, kept, folder).count() == 5
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, df.limit(0), folder).count() == 0, name


def test_pipeline_on_stored_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, folder)
        assert after.columns == docs.columns, name
        assert after.join(kept, "doc_id", "left_anti").count() == 0
        kept = after
    assert 0 < corpus_pipeline.run(spark, folder).count() <= docs.count()


def test_quality_rules_learn_in_few_tasks(spark):
    """The models pass over their rows hundreds of times: how many tasks a pass has follows from the rows' size."""
    draw = random.Random(4)
    values = [(draw.random(), draw.random()) for _ in range(400)]
    rows = spark.createDataFrame([(x, y, int(x + 0.2 * y > 0.6)) for x, y in values], "x double, y double, label int").repartition(60, "x")
    spark.sparkContext.setJobGroup("fit", "quality rules")
    try:
        model = fit_rules(rows, ["x", "y"])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("fit") for s in tracker.getJobInfo(job).stageIds}
    tasks = [found.numTasks for s in stages if (found := tracker.getStageInfo(s))]
    assert model.rules and len(tasks) > 20
    assert sum(n >= 60 for n in tasks) <= 2
