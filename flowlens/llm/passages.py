"""Remove passages of words that the corpus already has.

Every document belongs to one part, by a hash of its id. Parts never compare
texts with each other; they exchange hashes in two questions, and a part asks
for each hash once, however many of its documents share it:

1. Which anchors occur in other parts? Anchors are hashes of a few words,
   taken only where a word's number modulo a period lies in a difference
   cover. Two equal windows then always share an anchor at the same distance
   from their start, although most places are never hashed.
2. Anchors extend to whole windows. Which windows around shared anchors occur
   in a document with a smaller id?
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.layout import part_count, without
from flowlens.llm.words import (
    Texts,
    Words,
    covered,
    member,
    range_hashes,
    repeated,
    split_words,
    window_fits,
    window_hashes,
)

PART = "__part"
RESULTS = ("n_words", "n_removed")


def difference_cover(period: int) -> list[int]:
    """The smallest set of residues whose differences give all residues."""
    for size in range(1, period + 1):
        for rest in combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return list(cover)
    return [0]


def messages(part: int, bucket: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per bucket that has entries, holding its entries as bytes."""
    order = np.argsort(bucket, kind="stable")
    ids, first = np.unique(bucket[order], return_index=True)
    cut = [*first, len(order)]
    packed = {
        name: pa.array([x[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())
        for name, x in ((name, values[order]) for name, values in columns.items())
    }
    return pa.table({"bucket": pa.array(ids, pa.int32()), "part": pa.array([part] * len(ids), pa.int32()), **packed})


def replies(rows: pa.Table, chosen: Callable[[np.ndarray, pa.Table], np.ndarray]) -> pa.Table:
    """Send each part back those of its keys that ``chosen`` marks."""
    sent = [np.frombuffer(x, np.uint64) for x in rows["keys"].to_pylist()]
    keys = np.concatenate(sent)
    marks = np.split(chosen(keys, rows), np.cumsum([len(x) for x in sent])[:-1])
    return pa.table({"part": rows["part"], "keys": pa.array([k[m].tobytes() for k, m in zip(sent, marks)], pa.binary())})


def received(rows: pa.Table) -> np.ndarray:
    """All keys that came back to a part, in order."""
    return np.sort(np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64))


class Corpus:
    """The words of a part's documents, by id, with their hashes."""

    def __init__(self, docs: pa.Table, id_column: str, text_column: str) -> None:
        self.docs = docs.take(pc.sort_indices(docs[id_column]))
        self.texts = Texts.of(self.docs[text_column])
        self.words: Words = split_words(self.texts)
        self.hashes = range_hashes(self.texts.data, self.words.start, self.words.end)

    def anchors(self, width: int, period: int) -> tuple[np.ndarray, np.ndarray]:
        """Places at the difference cover, and the hashes of the words there."""
        cover = np.isin(np.arange(period), difference_cover(period))
        keys = window_hashes(self.hashes, width)
        at = np.flatnonzero(cover[self.words.place()[: len(keys)] % period] & window_fits(self.words, width))
        return at, keys[at]


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20, period: int = 13
) -> DataFrame:
    """Cut every word that a repeated window covers out of the texts.

    A window is ``window`` consecutive words of one document. It is repeated
    if the same words also start earlier: in a document with a smaller id, or
    earlier in the same document. Windows are judged on the input.

    Returns the rows of ``docs`` with the remaining text, ``n_words`` before
    and ``n_removed``; input columns of these two names are replaced. White
    space beside kept words stays as it was. A missing text stays missing and
    has no words. Texts shorter than a window stay whole. Rows that repeat an
    id count as one document's successive texts.
    """
    if not 0 < period <= window:
        raise ValueError("period must lie between 1 and the window's length")
    width = window - period + 1
    docs = without(docs, *RESULTS, PART)
    parts = part_count(docs, text_column)
    dealt = docs.withColumn(PART, F.pmod(F.xxhash64(docs[id_column]), F.lit(parts)).cast("int"))
    schema = T.StructType(
        [*docs.schema.fields, *(T.StructField(n, T.LongType()) for n in RESULTS)]
    )

    def ask_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        _, keys = Corpus(rows, id_column, text_column).anchors(width, period)
        keys = np.unique(keys)
        return messages(key[0].as_py(), keys % np.uint64(parts), keys=keys)

    def shared_anchors(rows: pa.Table) -> pa.Table:
        return replies(rows, lambda keys, _: member(keys, repeated(keys)))

    def ask_windows(key: tuple, rows: pa.Table, shared: pa.Table) -> pa.Table:
        corpus = Corpus(rows, id_column, text_column)
        at, keys = corpus.anchors(width, period)
        at = at[member(keys, received(shared)) | member(keys, repeated(keys))]
        fits = window_fits(corpus.words, window)
        near = covered(np.maximum(at - period + 1, 0), period, len(corpus.hashes))[: len(fits)]
        windows = np.flatnonzero(fits & near)
        keys, first = np.unique(window_hashes(corpus.hashes, window)[windows], return_index=True)
        bucket = window_hashes(corpus.hashes, window, 4)[windows[first]] % np.uint64(parts)
        ids = corpus.docs[id_column].to_numpy()[corpus.words.text_of()[windows[first]]]
        return messages(key[0].as_py(), bucket, keys=keys, ids=ids.astype(np.int64))

    def earlier_windows(rows: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), np.int64)

        def held_before(keys: np.ndarray, _: pa.Table) -> np.ndarray:
            order = np.lexsort((ids, keys))
            ordered = keys[order]
            again = np.zeros(len(keys), bool)
            again[order[1:]] = ordered[1:] == ordered[:-1]
            return again

        return replies(rows, held_before)

    def cut(key: tuple, rows: pa.Table, earlier: pa.Table) -> pa.Table:
        corpus = Corpus(rows, id_column, text_column)
        fits = np.flatnonzero(window_fits(corpus.words, window))
        keys = window_hashes(corpus.hashes, window)[fits]
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        again |= member(keys, received(earlier))
        gone = covered(fits[again], window, len(corpus.hashes))
        return cut_words(corpus, gone, text_column).select(schema.names)

    anchors = dealt.groupBy(PART).applyInArrow(ask_anchors, "bucket int, part int, keys binary")
    shared = anchors.groupBy("bucket").applyInArrow(shared_anchors, "part int, keys binary")
    windows = (
        dealt.groupBy(PART)
        .cogroup(shared.groupBy("part"))
        .applyInArrow(ask_windows, "bucket int, part int, keys binary, ids binary")
    )
    earlier = windows.groupBy("bucket").applyInArrow(earlier_windows, "part int, keys binary")
    return dealt.groupBy(PART).cogroup(earlier.groupBy("part")).applyInArrow(cut, schema)


def cut_words(corpus: Corpus, gone: np.ndarray, text_column: str) -> pa.Table:
    """The documents without the marked words and the white space after them."""
    words, (data, offsets) = corpus.words, corpus.texts
    last = np.repeat(offsets[1:], np.diff(words.first))
    after = np.minimum(np.append(words.start[1:], len(data)), last)
    change = np.zeros(len(data) + 1, np.int8)
    change[words.start[gone]] += 1
    np.subtract.at(change, after[gone], 1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    sizes = np.concatenate([[0], np.cumsum(kept, dtype=np.int64)])[offsets]
    column = corpus.docs[text_column].combine_chunks()
    text = pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[kept]))
    )
    text = pc.if_else(pc.is_null(column), pa.scalar(None, pa.large_string()), text).cast(column.type)
    docs = corpus.docs.set_column(corpus.docs.schema.get_field_index(text_column), text_column, text)
    removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
    return docs.append_column("n_words", pa.array(np.diff(words.first), pa.int64())).append_column(
        "n_removed", pa.array(np.diff(removed), pa.int64())
    )
