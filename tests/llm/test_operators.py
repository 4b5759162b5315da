"""Corpus operators against brute-force versions on small made-up texts.

The texts hold copies, shared passages and odd rows: missing and empty texts,
white space only, very short ones, and input columns named like results.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import language
from flowlens.llm.chat import repair_conversations
from flowlens.llm.contamination import (
    find_contamination,
    index_documents,
    item_terms,
    proximity_matches,
    term_counts,
)
from flowlens.llm.language import identify_languages, train_language_models
from flowlens.llm.licenses import find_licenses
from flowlens.llm.near_duplicates import near_duplicates
from flowlens.llm.packing import pack_documents
from flowlens.llm.passages import difference_cover, remove_repeats
from flowlens.llm.quality import judge_quality
from flowlens.llm.repeated_bytes import remove_repeated_bytes
from flowlens.llm.shards import assign_slots, latest_map, rebalance, shard_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdéfg", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 150))) for _ in range(60)]
    for i in range(15):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(texts[i + 20] + "\n" + " ".join(texts[i].split()[:26]))
    return texts + [texts[0], texts[0], None, "", " \t\n", "one", "one", "ONE two", "x " * 60]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "aa" if i % 2 else None, "s", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_difference_cover_meets_every_shift():
    for period in (1, 7, 13):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages(docs, texts):
    got = by_id(remove_repeats(docs, window=20))
    seen = set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        left = [w for w, g in zip(words, gone) if not g]
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), sum(gone))
        assert got[i]["text"] == text if not any(gone) else WORD.findall(got[i]["text"]) == left


@pytest.mark.parametrize("crowd", [256, 3, 1])
def test_repeated_bytes(docs, texts, crowd):
    got = by_id(remove_repeated_bytes(docs, length=50, crowd=crowd))
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = {data[at : at + 50]: at for at in range(len(data) - 49)}
        for at in range(len(data) - 49):
            if data[at : at + 50] in seen:
                gone[at : at + 50] = b"\1" * 50
        seen |= own.keys()
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(data), sum(gone))
        assert got[i]["n_spans"] == len([x for x in bytes(gone).split(b"\0") if x])


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("node_size", [1024, 4])
def test_near_duplicates(docs, texts, node_size):
    got = by_id(near_duplicates(docs, node_size=node_size))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert all(got[i]["kept"] == (group[i] == i) for i in range(len(texts)))


def test_near_duplicates_among_documents_that_share_most_of_their_text(spark):
    rng = random.Random(5)
    shared = [f"s{i}" for i in range(160)]
    texts = [[*shared, *(f"w{rng.random()}" for _ in range(44))] for _ in range(600)]
    copies = [[*t[:40], f"x{i}", *t[41:190], f"y{i}", *t[191:]] for i, t in enumerate(texts[:150])]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + copies)]
    got = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), node_size=64))
    assert [got[i]["component_id"] for i in range(750)] == [*range(600), *range(150)]


def test_contamination(spark, docs, texts):
    items = [(1, " ".join(texts[3].split()[5:30])), (2, "Changed"), (3, None), (4, "?!"), (5, "never there at all")]
    items = spark.createDataFrame(items, "item_id int, text string")
    got = by_id(find_contamination(docs, items, window=13))
    assert got[3]["items"] == ["1"] and got[3]["n_hit"] == 25 and got[3]["contaminated"]
    assert got[60]["items"] == ["2"] and got[60]["n_hit"] == 1
    missing = texts.index(None)
    assert (got[missing]["n_words"], got[missing]["n_hit"], got[missing]["contaminated"]) == (0, 0, False)
    terms = item_terms(items, "item_id", "text")
    index = index_documents(docs, terms, "doc_id", "text")
    near = proximity_matches(index, term_counts(index), terms, rare=3, within=25)
    assert (3, 1) in {(r["id"], r["item"]) for r in near.collect()}


def test_proximity_passes_over_words_that_no_document_has(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red and more")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue green unseen red"), (2, "red unseen absent")], "item_id int, text string")
    terms = item_terms(items, "item_id", "text")
    index = index_documents(docs, terms, "doc_id", "text")
    near = proximity_matches(index, term_counts(index), terms, rare=3, within=5)
    assert {(r["id"], r["item"]) for r in near.collect()} == {(1, 1)}


def test_contamination_equals_brute_force(spark, docs, texts):
    rng = random.Random(4)
    items = [" ".join((texts[rng.randrange(90)] or "x").split()[at : at + rng.randint(1, 20)]) for at in range(40)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = by_id(find_contamination(docs, table, window=6))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = []
    for item in items:
        words = word.findall(item.lower())
        phrases.append({tuple(words[i : i + 6]) for i in range(max(1, len(words) - 5))} if words else set())
    for i, text in enumerate(texts):
        words = word.findall((text or "").lower())
        hit, found = set(), set()
        for number, wanted in enumerate(phrases):
            for phrase in wanted:
                for at in range(len(words) - len(phrase) + 1):
                    if tuple(words[at : at + len(phrase)]) == phrase:
                        hit.update(range(at, at + len(phrase)))
                        found.add(str(number))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(words), len(hit), sorted(found))


def test_rows_without_an_id_are_kept(spark):
    rows = [(None, "red green blue", "en", "web"), (None, None, None, None), (1, "red green", "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame([(1, "red green")], "item_id int, text string")
    found = sorted((r["doc_id"] or 0, r["contaminated"]) for r in find_contamination(docs, items).collect())
    assert found == [(0, False), (0, False), (1, True)]
    assert [r["kept"] for r in near_duplicates(docs).collect()] == [True] * 3
    assert judge_quality(docs).count() == 3


def test_packing(docs, texts):
    from flowlens.llm.tokens import tokenizer

    rows = pack_documents(docs, capacity=64).collect()
    encode = tokenizer(os.environ["TOKENIZER_DIR"]).encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["piece"]):
            part = ids[at : at + r["length"]]
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
            assert r["piece"] == 0 or r["length"] == 64
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.1 * total / 64 + 1


def test_special_tokens_and_long_runs_are_encoded_alike():
    import pyarrow as pa

    from flowlens.llm.tokens import token_ids, tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    odd = ["a<|endoftext|>b", "  \n\n x" * 50, "é" * 300, ""]
    want = [tokenizer(folder).encode(t, add_special_tokens=False).ids for t in odd]
    assert [x.tolist() for x in token_ids(pa.array(odd), folder)] == want


def test_shards(docs, texts, tmp_path):
    rows = shard_documents(docs, 4, str(tmp_path / "map"), slots=256).collect()
    loads, slots = Counter(), defaultdict(list)
    for r in rows:
        data = (texts[r["id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and max(loads.values()) < 1.1 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_stored_slot_map_is_edited_as_documents_arrive(spark, docs, tmp_path):
    path = str(tmp_path / "map")

    def place(rows, shards=4):
        found = shard_documents(rows, shards, path, slots=256).collect()
        loads = Counter()
        for r in found:
            loads[r["shard"]] += r["size"]
        return {r["id"]: r["shard"] for r in found}, loads

    before, _ = place(docs)
    assert place(docs)[0] == before and latest_map(spark, path)[0] == 1
    grown = docs.union(docs.withColumn("doc_id", F.col("doc_id") + 1000).where("doc_id % 3 = 0"))
    after, loads = place(grown)
    assert latest_map(spark, path)[0] == 2 and max(loads.values()) < 1.1 * min(loads.values())
    assert sum(after[i] != shard for i, shard in before.items()) < len(before) / 4
    assert set(place(grown, 5)[0].values()) == set(range(5))
    with pytest.raises(ValueError):
        shard_documents(docs, 4, path, slots=128)


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(500)}
    before = assign_slots(sizes, 4, 500)
    after = rebalance(before, sizes, 5)
    loads = Counter()
    for slot, shard in after.items():
        loads[shard] += sizes[slot]
    assert len(loads) == 5 and max(loads.values()) < 1.03 * min(loads.values())
    moved = [s for s in before if before[s] != after[s]]
    assert len(moved) < 110 and {after[s] for s in moved} == {4}


def test_languages(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ba", "do", "ki"], "bb": ["str", "ung", "eis"]}
    # Made-up languages, each with its own syllables.
    rows = [(k, " ".join("".join(rng.choices(v, k=3)) for _ in range(40))) for k, v in sounds.items() for _ in range(150)]
    labelled = spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string")
    models = train_language_models(labelled)
    asked = ["badoki kidoba dodoki", "strungeis eisungstr", None, "12 ?", "", "привет как дела сегодня у вас"]
    got = identify_languages(spark.createDataFrame([(t,) for t in asked], "text string"), models).collect()
    assert [r["lang_pred"] for r in got[:5]] == ["aa", "bb", "und", "und", "und"]
    assert [r["rejected"] for r in got] == [False, False, True, True, True, True]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert train_language_models(labelled.limit(0)) is None
    assert identify_languages(labelled, None).where("lang_pred <> 'und'").isEmpty()


def test_each_different_gram_is_looked_up_once(monkeypatch):
    grams, first, _ = language.letter_grams(["one two " * 500, "two one", None])
    own, counts = np.unique(grams[first[1] : first[2]], return_counts=True)
    models = language.LanguageModels(["en"], language.build_levels(np.zeros(len(own), int), own, counts, 1), None, None)
    alone = [models.surprise(*language.letter_grams([t])[:2])[0, 0] for t in ("one two " * 500, "two one")]
    looked_up = []
    search = language.search
    monkeypatch.setattr(language, "search", lambda ordered, values: looked_up.append(len(values)) or search(ordered, values))
    assert models.surprise(grams, first)[:, 0] == pytest.approx([*alone, models.surprise(*language.letter_grams([None])[:2])[0, 0]])
    assert max(looked_up) < 30


def test_quality(docs, texts):
    got = by_id(judge_quality(docs))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        row = got[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_repeat_words"] == len(again)
        assert row["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert row["kept"] == (not row["base_failed"])


def test_quality_rejects_texts_full_of_symbols(spark, texts):
    rows = [(i, texts[i % 60], "a", "s") for i in range(300)] + [(999, "ab### cd$$$ e&&& fg***" * 30, "a", "s")]
    got = by_id(judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [i for i, r in got.items() if not r["kept"]] == [999]


def test_quality_rejects_texts_of_repeated_lines(spark, texts):
    rng = random.Random(8)
    menu = "\n".join(rng.choices(texts[0].split()[:10], k=80))
    once = "\n".join([*texts[1].split()[:9], *texts[1].split()[:1], texts[2]])
    rows = [(i, texts[i % 60], "a", "s") for i in range(300)] + [(998, once, "a", "s"), (999, menu, "a", "s")]
    got = by_id(judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert got[999]["n_dup_lines"] >= 70 and not got[999]["base_failed"] and got[998]["n_dup_lines"] == 1
    assert [i for i, r in got.items() if not r["kept"]] == [999]


def test_licenses(spark):
    texts = ["Some words. Released under the MIT License. More.", "licensed UNDER cc by-nc 4.0", "no licence here", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r[0], r[1]) for r in find_licenses(rows).collect()} == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_short_license_notices(spark):
    texts = ["Words. All rights\nreserved.", "MIT License", "all rights are reserved", "all rights", "reserved", "Custom"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {tuple(r) for r in find_licenses(rows).collect()} == {(0, "All rights reserved", 1.0), (1, "MIT", 1.0)}
    own = {"own": ["custom", "?"], "other": ["Custom!"]}
    assert {(r[0], r[1]) for r in find_licenses(rows, texts=own).collect()} == {(5, "own"), (5, "other")}


def test_related_licenses_are_told_apart(spark):
    texts = [
        "under the GNU Affero General Public License.", "the GNU Lesser General Public License, or", "LGPL-2.1 only",
        "Dedicated under CC0 1.0.", "SPDX: AGPL-3.0", "SPDX: GPL-3.0", "the general public", "CC0 2.0",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in find_licenses(rows).collect()}
    assert found == {(0, "AGPL-3.0"), (1, "LGPL"), (2, "LGPL"), (3, "CC0-1.0"), (4, "AGPL-3.0"), (5, "GPL-3.0")}


def test_licenses_equal_a_search_of_every_window(spark):
    from flowlens.llm.license_texts import LICENSE_TEXTS

    rng = random.Random(6)
    word = re.compile(r"(?:[^\W_]|[^\x00-\x7F])+")
    notices = [(name, word.findall(text.lower())) for name, wording in LICENSE_TEXTS.items() for text in wording]
    texts: list[str | None] = [None, ""]
    for i in range(120):
        # Made-up texts that hold a notice with some of its words changed.
        notice = list(rng.choice(notices)[1])
        for _ in range(rng.randrange(3)):
            notice[rng.randrange(len(notice))] = "changed"
        around = [f"w{rng.randrange(500)}" for _ in range(60)]
        texts.append(" ".join([*around[: i % 60], *notice, *around[i % 60 :]]))
    want = set()
    for i, text in enumerate(texts):
        words = word.findall((text or "").lower())
        for name, notice in notices:
            width = min(5, len(notice))
            wanted = {tuple(notice[k : k + width]) for k in range(len(notice) - width + 1)} if width == 5 else {tuple(notice)}
            there = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
            if len(wanted & there) >= 0.8 * len(wanted):
                want.add((i, name))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["license"]) for r in find_licenses(rows).collect()} == want


def test_conversations(spark):
    # Made-up chat turns with roles out of order, missing or unknown.
    turns = [
        ("a", 0, "user", "hi"), ("a", 1, "user", "there"), ("a", 2, "assistant", "yes <|user|>"),
        ("b", 0, "assistant", "hello"), ("b", 1, None, "what"), ("c", 0, "system", None), (None, 0, "user", "x"),
    ]
    turns += [("long", i, ("user", "assistant")[i % 2], str(i)) for i in range(3000)]
    df = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string").repartition(5)
    got = defaultdict(list)
    # Small partitions stay apart, so that the long conversation lies in several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = repair_conversations(df).orderBy("part").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for r in rows:
        got[r["conv_id"]].append(r)
    assert got["a"][0]["rendered"] == "<|user|>\nhi\nthere\n<|assistant|>\nyes < |user|>\n" and got["a"][0]["cost"] == 1
    assert got["b"][0]["rendered"].startswith("<|user|>\n\n<|assistant|>\nhello\n")
    assert got["c"][0]["n_inserted"] == 1 and got[None][0]["rendered"] == "<|user|>\nx\n"
    assert len(got["long"]) > 1 and sum(r["cost"] for r in got["long"]) == 0
    whole = "".join(r["rendered"] for r in got["long"])
    assert whole == "".join(f"<|{('user', 'assistant')[i % 2]}|>\n{i}\n" for i in range(3000))


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    results = [
        remove_repeats(none), remove_repeated_bytes(none), near_duplicates(none), pack_documents(none),
        find_contamination(none, items), judge_quality(none), find_licenses(none),
        shard_documents(none, 3, str(tmp_path / "map")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert find_contamination(docs, items.limit(0)).where(F.col("n_hit") > 0).isEmpty()
