"""Near duplicates hidden in a large family of texts on one template. All texts are made up for the test."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from tidewater.llm import near_duplicates
from tidewater.session import short_lived_shuffles


def edited(rng, words, edits, start, new):
    out = list(words)
    for i in rng.choice(len(words), edits, replace=False):
        out[i] = f"{start}{next(new)}"
    return out


def sets(words, size=3):
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


@pytest.fixture(scope="module")
def family():
    """3,000 texts at a similarity of about 0.8 to each other, 150 of them with a copy at about 0.88."""
    rng, new = np.random.default_rng(11), iter(range(10**9))
    template = [f"w{i}" for i in range(300)]
    texts = [edited(rng, template, 11, "a", new) for _ in range(3000)]
    texts += [edited(rng, texts[i], 6, "b", new) for i in range(150)]
    return [texts[i] for i in rng.permutation(len(texts))]


def brute_force_groups(texts, percent):
    """Each text's smallest linked index: common shingles are counted by an index from shingle to texts."""
    found = [sets(t) for t in texts]
    number = {s: k for k, s in enumerate(set().union(*found))}
    often = Counter(s for f in found for s in f)
    common = [s for s in often if often[s] > 5]
    place = {s: k for k, s in enumerate(common)}
    x = np.zeros((len(texts), len(common)), np.float32)
    rare = {}
    for i, f in enumerate(found):
        for s in f:
            if s in place:
                x[i, place[s]] = 1
            else:
                rare.setdefault(number[s], []).append(i)
    shared = x @ x.T
    for held in rare.values():
        for i in held:
            shared[i, held] += 1
    size = np.array([len(f) for f in found])
    linked = 100 * shared >= percent * (size[:, None] + size - shared)
    label = np.arange(len(texts))
    while True:
        least = np.array([label[row].min() for row in linked])
        if (least == label).all():
            return label
        label = least


@pytest.mark.parametrize("partitions", [3, 40])
def test_every_link_of_a_family_is_found(spark, family, partitions):
    want = brute_force_groups(family, 85)
    assert 100 < (want != np.arange(len(want))).sum() < 400
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(family)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(df, 3, 85).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [i for i, c in enumerate(want) if found[i] != c] == []


def test_copies_that_only_their_source_links_are_one_group(spark):
    """1,500 copies at about 0.87 to their source and 0.75 to each other."""
    rng, new = np.random.default_rng(5), iter(range(10**9))
    source = [f"w{i}" for i in range(300)]
    texts = [edited(rng, source, 7, "a", new) for _ in range(1500)]
    texts.insert(700, source)
    want = brute_force_groups(texts, 85)
    assert (want == 0).sum() > 1400
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(df, 3, 85).collect()}
    assert [i for i, c in enumerate(want) if found[i] != c] == []


@pytest.mark.parametrize("few", [2, 16])
def test_shared_shingles_are_counted_for_every_pair(monkeypatch, few):
    monkeypatch.setattr(near_duplicates, "FEW", few)
    monkeypatch.setattr(near_duplicates, "COLUMNS", 7)
    rng = np.random.default_rng(3)
    held = [set(rng.integers(0, 60, 25).tolist()) for _ in range(20)]
    found, size = np.array([s for h in held for s in sorted(h)], np.uint64), np.array([len(h) for h in held])
    want = np.array([[len(a & b) for b in held] for a in held])
    assert (near_duplicates.shared_shingles(found, size, 8) == want[:8, 8:]).all()
    assert (near_duplicates.shared_shingles(found, size, 0) == np.triu(want, 1)).all()


@pytest.mark.parametrize("percent", [40, 80, 85, 95])
def test_linked_sets_have_a_part_in_common(percent):
    """Pairs of random sets that are as far apart as a link allows."""
    rng, pairs = np.random.default_rng(percent), []
    for n in np.exp(rng.uniform(1, 6, 1000)).astype(int):
        gone = int(rng.integers(0, n * (100 - percent) // 100 + 1))
        new = 100 * (n - gone) // percent - n
        a, more = rng.integers(0, 1 << 63, n).astype(np.uint64), rng.integers(0, 1 << 63, new).astype(np.uint64)
        if gone or new:
            pairs += [np.sort(a), np.sort(np.concatenate((a[gone:], more)))]
    at = np.concatenate(([0], np.cumsum([len(x) for x in pairs])))
    row, part = near_duplicates.common_parts(np.concatenate(pairs), at, percent)
    held = [set() for _ in pairs]
    for i, p in zip(row.tolist(), part.tolist()):
        held[i].add(p)
    assert len(pairs) > 500 and all(a & b for a, b in zip(held[::2], held[1::2]))


def test_links_that_the_forest_misses_are_found(spark):
    """Five pairs at a similarity of exactly 0.85 that begin alike in no tree, found by trying 600,000 such pairs."""
    missed = [20334, 207642, 424641, 459192, 573887]
    texts = [(n * 10 + k, " ".join(f"{i}w{j}" for j in range(length))) for n, i in enumerate(missed) for k, length in enumerate((19, 22))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 10 * 10 for i, _ in texts}


def test_only_parts_that_groups_share_become_rows():
    """Parts travel as 12 bytes each; every part that texts of different groups share comes back, with its texts."""
    rng = np.random.default_rng(8)
    lines = [" ".join(f"w{k}" for k in rng.integers(0, 10**9, 200)) for _ in range(40)]
    texts = lines + [f"{line} more" for line in lines[:20]]
    node = np.arange(len(texts)) + (7 << 40)
    group = np.where(np.arange(len(texts)) < 50, node, node - 40)  # The last ten are in the group of the text they repeat.
    batch = pa.record_batch({"node": node, "group": group, "text": texts})
    row, part = near_duplicates.common_parts(*near_duplicates.shingle_sets(batch.column("text"), 3), 85)
    packed = pa.Table.from_batches(near_duplicates._parts(3, 85, 16)([batch]))
    assert sum(len(x) for x in packed.column("parts").to_pylist()) == 12 * len(part)
    held = {}
    for i, p in zip(row.tolist(), part.tolist()):
        held.setdefault(p, []).append(i)
    want = sorted(sorted(rows) for rows in held.values() if len({group[i] for i in rows}) > 1)
    found = {}
    for bucket in packed.column("bucket").unique().to_pylist():
        shared = near_duplicates._shared_parts(packed.filter(pa.compute.equal(packed.column("bucket"), bucket)))
        for r in shared.to_pylist():
            found.setdefault(r["run"], []).append(r["low"])
    assert len(want) > 100 and sorted(sorted(rows) for rows in found.values()) == want


def test_shuffle_files_go_once_a_table_is_written(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disk.getAllFiles()) if "shuffle_" in f.getName()}
    before = shuffles()
    with short_lived_shuffles(spark):
        spark.range(1000).repartition(3).write.parquet(str(tmp_path / "rows"))
    until = time.time() + 20
    while shuffles() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffles() - before and spark.read.parquet(str(tmp_path / "rows")).count() == 1000
