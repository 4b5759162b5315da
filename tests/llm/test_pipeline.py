"""The corpus pipeline on a small made-up folder."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Texts in two made-up languages; some are copies, share a passage, or hold a benchmark item."""
    path = tmp_path_factory.mktemp("corpus")
    rng = random.Random(2)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)] for lang, letters in (("aa", "abcde"), ("zz", "uvwxyz"))}
    texts = [(" ".join(rng.choices(words[lang], k=rng.randint(60, 120))), lang) for lang in ("aa", "zz") for _ in range(60)]
    passage = " ".join(rng.choices(words["aa"], k=30))
    item = " ".join(rng.choices(words["zz"], k=15))
    texts += [texts[3], (texts[4][0] + " " + passage, "aa"), (texts[5][0][::-1] + " " + passage, "aa")]
    texts += [(" ".join(rng.choices(words["zz"], k=60)) + " " + item, "zz"), (None, "aa")]
    rows = [(i, t, lang, "web" if i % 2 else None, len(t or "")) for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_does_its_work(spark, folder):
    kept = {name: docs for name, docs in corpus_pipeline.stored_stages(spark, folder)}
    assert list(kept) == ["input", *[name for name, _ in corpus_pipeline.STAGES]]
    ids = {name: {r["doc_id"] for r in docs.select("doc_id").distinct().collect()} for name, docs in kept.items()}
    assert 124 in ids["input"] and 124 not in ids["language"]
    assert {3, 120} <= ids["language"] and ids["near duplicates"] & {3, 120} == {3}
    cut = {r["doc_id"]: r["text"] for r in kept["repeated passages"].collect()}
    whole = {r["doc_id"]: r["text"] for r in kept["input"].collect()}
    assert len(cut[122]) < len(whole[122]) and cut[10] == whole[10]
    assert 123 in ids["repeated passages"] and 123 not in ids["benchmark"]
    assert ids["packing"] == ids["benchmark"] and len(ids["packing"]) > 110
    assert all(docs.columns == kept["input"].columns for name, docs in kept.items() if name != "packing")


def test_language_mix_equals_a_recount(spark, folder):
    found = {(r["stage"], r["lang"], r["source"]): tuple(r)[4:] for r in corpus_pipeline.language_mix(spark, folder).collect()}
    want: dict[tuple, list[int]] = {}
    for name, docs in corpus_pipeline.stored_stages(spark, folder):
        for r in docs.collect() if name != "packing" else []:
            entry = want.setdefault((name, r["lang"], r["source"]), [0, 0, 0])
            text = r["text"] or ""
            for i, n in enumerate((1, len(re.findall(r"[^\x20\x09-\x0D]+", text)), len(text.encode()))):
                entry[i] += n
    assert found == {k: tuple(v) for k, v in want.items()}
