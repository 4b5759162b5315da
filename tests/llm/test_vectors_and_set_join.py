"""Whitening, hard negatives and the set join against brute-force versions.

Vectors and texts are made up. Among them are copies, ties, missing and
non-finite entries, short vectors, and columns named like results.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm.negatives import mine_negatives
from flowlens.llm.set_join import join_sets
from flowlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string, rank string"
BAD = [None, [1.0, None], [float("nan"), 0.5], [float("inf"), 0.5], [0.5, float("-inf")]]


def made_up_vectors() -> list[tuple]:
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.5) for _ in range(6)] for _ in range(4)]
    vectors = [[c + rng.gauss(0, 0.2) for c in centres[i % 4]] for i in range(300)]
    vectors += vectors[:40] + [vectors[7]] * 30 + [v[:4] for v in vectors[:5]] + BAD + [[]]
    labels = [rng.randrange(3) if i % 50 else None for i in range(len(vectors))]
    return [(i, v, label, "clash", "clash") for i, (v, label) in enumerate(zip(vectors, labels))]


@pytest.fixture(scope="module")
def rows():
    return made_up_vectors()


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def grid(vector: list[float], dims: int = 6) -> np.ndarray:
    steps = np.floor(256 * np.array(vector, np.float32).astype(float)).astype(np.int64)
    return np.pad(steps, (0, dims - len(steps)))


def test_whitening(vectors, rows):
    found = {r["vec_id"]: r for r in whiten(vectors, components=3, block=16).collect()}
    usable = {i: grid(v) for i, v, *_ in rows if v not in BAD and not any(v is b for b in BAD)}
    assert set(found) == set(usable)
    distinct = np.unique(np.stack(list(usable.values())), axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = {i: (x - total / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]) for i, x in usable.items()}
    signs = np.sign(np.array(found[0]["whitened"]) * want[0])
    for i, x in usable.items():
        assert found[i]["n_fit"] == n and found[i]["rank"] == "clash"
        assert found[i]["deviation"] == int(((n * x - total) ** 2).sum())
        assert np.allclose(np.array(found[i]["whitened"]) * signs, want[i], atol=1e-9)
        assert np.allclose(found[i]["explained"], values[::-1][:3] / values.sum())
        assert found[i]["identity_error"] < 1e-9


def test_whitening_without_variance(spark, vectors):
    assert whiten(vectors.limit(0)).collect() == []
    same = spark.createDataFrame([(i, [0.5, 0.25], 1, "", "") for i in range(3)], SCHEMA)
    assert [(r["n_fit"], r["deviation"], r["whitened"]) for r in whiten(same).collect()] == [(1, 0, [])] * 3
    line = spark.createDataFrame([(i, [float(i), 1.0], 1, "", "") for i in range(5)], SCHEMA)
    assert all(len(r["whitened"]) == 1 and r["explained"] == [1.0] for r in whiten(line).collect())


def negatives_by_force(rows: list[tuple], every: int) -> set[tuple]:
    usable = {i: (grid(v), label) for i, v, label, *_ in rows if label is not None and not any(v is b for b in BAD)}
    want = set()
    for anchor, (x, label) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-int(x @ y), i, other) for i, (y, other) in usable.items() if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:5]
            want |= {(anchor, positive, k + 1, i, -top, -score) for k, (score, i, _) in enumerate(hard)}
    return want


def test_hard_negatives(vectors, rows):
    found = mine_negatives(vectors, F.col("vec_id") % 3 == 0).collect()
    want = negatives_by_force(rows, 3)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_hard_negatives_of_repeated_and_missing_rows(spark, vectors):
    assert mine_negatives(vectors.limit(0), F.col("vec_id") == 0).collect() == []
    assert mine_negatives(vectors, F.lit(False)).collect() == []
    # The first of the rows with id 2 counts: the one with the smaller label.
    rows = [(0, [1.0], 1), (1, [1.0], 1), (2, [1.0], 1), (2, [0.9], 0), (None, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in mine_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    rng = random.Random(9)
    words = ["".join(rng.choices("ABcdé", k=rng.randint(1, 6))) for _ in range(400)]
    common = " ".join(rng.choices(words, k=40))
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(5, 200))) for _ in range(40)]
    for i in range(160):  # versions of one text, more than fit in a node
        version = texts[0].split() + ["end"] * 60
        for _ in range(rng.randint(0, 3)):
            version[rng.randrange(len(version))] = f"changed{rng.randrange(9)}"
        texts.append(" ".join(version))
    for i in range(1, 30):
        version = texts[i].split()
        version[rng.randrange(len(version))] = "new"
        texts += [" ".join(version), common + " " + " ".join(rng.choices(words, k=4)), texts[i].lower()]
    return texts + [None, "", " \n", "one", "ONE", "one two", "one two three four", texts[5]]


def groups_by_force(texts: list[str | None], percent: int) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("node_size", [1024, 16])
def test_set_join(spark, node_size):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "one two", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(4)
    found = {r["doc_id"]: r for r in join_sets(docs, node_size=node_size).collect()}
    want = groups_by_force(texts, 85)
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(texts))] == want
    assert len(found) == len(rows) and found[None]["component_id"] is None


def test_set_join_of_an_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "x"), (2, "x"), (3, "a b c d e")], "doc_id long, text string")
    assert join_sets(docs.limit(0)).collect() == []
    assert sorted((r["doc_id"], r["component_id"]) for r in join_sets(docs).collect()) == [(1, 1), (1, 1), (2, 1), (3, 3)]
