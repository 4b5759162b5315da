"""Remove byte strings that documents with smaller ids have.

Parts of the corpus exchange questions as in :mod:`flowlens.llm.passages`.
First they ask for anchors: in every stretch as long as a match, the short
gram with the smallest hash. Equal stretches have equal anchors at equal
places. Then they ask about the surroundings of shared anchors, which hold all
matches that could contain the anchor. Equal surroundings belong to the first
document that has them. Only where an anchor has different surroundings do
their first holders send the bytes; whoever receives those of one anchor sorts
their suffixes and sees which matches begin alike, and in which document first.

A common phrase has about as many surroundings as documents. Around such crowded
anchors each part sends every match once, to whoever receives that match. No one
then gets more than one entry per part for it, however common the phrase is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.layout import part_count, without
from flowlens.llm.passages import PART, messages
from flowlens.llm.suffixes import Suffixes
from flowlens.llm.words import BLOCK, Texts, covered, member, mix, range_hashes, repeated, window_hashes

RESULTS = ("kept", "n_bytes", "n_removed", "n_spans")
GRAM = 26
# Marks of the strings that begin around an anchor: all earlier, or not known yet.
ALL, UNKNOWN = np.uint32(0xFFFFFFFF), np.uint32(0)
# Stands for all anchors whose surroundings are dealt out one by one.
CROWDED = np.uint64(0)


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return choose(values[:-rest], values[rest:]) if rest else values


class Contexts:
    """The anchors of a part's documents and the bytes around them."""

    def __init__(self, docs: pa.Table, id_column: str, text_column: str, length: int) -> None:
        self.docs = docs.take(pc.sort_indices(docs[id_column]))
        self.ids = self.docs[id_column].to_numpy()
        self.texts = Texts.of(self.docs[text_column])
        self.length = length
        self.reach = length - GRAM
        self.at, self.keys = self.anchors()

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Where some stretch has its gram with the smallest hash, and the hashes."""
        data, offsets = self.texts
        places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for low in range(0, len(data), BLOCK):
            begin = max(low - self.reach, 0)
            part = data[begin : low + BLOCK + self.length - 1]
            if len(part) < self.length:
                continue
            grams = window_hashes(part, GRAM, 12) | np.uint64(1)
            least = sliding(grams, self.reach + 1, np.minimum)
            # A stretch that runs into the next document chooses nothing.
            edges = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, begin + len(part), "left")]
            for edge in edges - begin:
                least[max(edge - self.length + 1, 0) : edge] = 0
            padding = np.zeros(self.reach, np.uint64)
            chosen = sliding(np.concatenate([padding, least, padding]), self.reach + 1, np.maximum) == grams
            chosen[: low - begin] = False
            chosen[low - begin + BLOCK :] = False
            found = np.flatnonzero(chosen)
            places.append(found + begin)
            keys.append(grams[found])
        return np.concatenate(places), np.concatenate(keys)

    def keep(self, marks: np.ndarray) -> None:
        self.at, self.keys = self.at[marks], self.keys[marks]

    def bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per anchor its document and where the bytes around it begin and end."""
        offsets = self.texts.offsets
        owner = np.searchsorted(offsets, self.at, "right") - 1
        begin = np.maximum(self.at - self.reach, offsets[owner])
        return owner, begin, np.minimum(self.at + self.length, offsets[owner + 1])

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where matches around the chosen anchors begin, their hashes and document ids."""
        _, begin, end = self.bounds()
        starts = self.at[chosen, None] - self.reach + np.arange(self.reach + 1)
        starts = np.unique(starts[(starts >= begin[chosen, None]) & (starts + self.length <= end[chosen, None])])
        owner = np.searchsorted(self.texts.offsets, starts, "right") - 1
        return starts, range_hashes(self.texts.data, starts, starts + self.length, 14), self.ids[owner]

    def names(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each anchor's surroundings and its place in them."""
        around = range_hashes(self.texts.data, begin, end, 13)
        return mix(around ^ mix((self.at - begin).astype(np.uint64)))


def remove_repeated_bytes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50, crowd: int = 256
) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers.

    A string is repeated if it also occurs in a document with a smaller id;
    strings are judged on the input. Returns the rows of ``docs`` without the
    text, with ``kept`` (the remaining bytes, which may cut a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of gaps; input
    columns of these names are replaced. A missing text counts as empty. Rows
    that repeat an id are one document.

    Anchors in more than ``crowd`` parts, or with more than ``crowd`` different
    surroundings, are compared match by match; the result is the same.
    """
    if crowd < 1:
        raise ValueError("crowd must be at least 1")
    if not GRAM < length <= GRAM + 31:
        raise ValueError(f"length must lie between {GRAM + 1} and {GRAM + 31}")
    reach = length - GRAM
    around = length + reach
    docs = without(docs, *RESULTS, PART)
    parts = part_count(docs, text_column)
    dealt = docs.withColumn(PART, F.pmod(F.xxhash64(docs[id_column]), F.lit(parts)).cast("int"))
    others = [f for f in docs.schema.fields if f.name != text_column]
    added = [T.StructField("kept", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in RESULTS[1:])]
    schema = T.StructType([*others, *added])

    def anchors_by_bucket(contexts: Contexts) -> tuple[np.ndarray, np.ndarray]:
        """A part's distinct anchors in the order in which buckets get them, and the buckets."""
        keys = np.unique(contexts.keys)
        bucket = mix(keys) % np.uint64(parts)
        order = np.argsort(bucket, kind="stable")
        return keys[order], bucket[order]

    def ask_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        keys, bucket = anchors_by_bucket(Contexts(rows, id_column, text_column, length))
        # Half of a hash is enough within a bucket; the second question settles false matches.
        return messages(key[0].as_py(), bucket, keys=(keys >> np.uint64(32)).astype(np.uint32))

    def shared_anchors(rows: pa.Table) -> pa.Table:
        """Answer in the order asked: 0 for an anchor of one part, 1 if more have it, 2 if very many."""
        _, same, holders = np.unique(gather(rows, "keys", "u4"), return_inverse=True, return_counts=True)
        answers = ((holders > 1).astype(np.uint8) + (holders > crowd))[same]
        ends = np.cumsum([len(x) // 4 for x in rows["keys"].to_pylist()])[:-1]
        return rows.select(["bucket", "part"]).append_column(
            "answers", pa.array([x.tobytes() for x in np.split(answers, ends)], pa.binary())
        )

    def ask_contexts(key: tuple, rows: pa.Table, shared: pa.Table) -> pa.Table:
        contexts = Contexts(rows, id_column, text_column, length)
        keys, _ = anchors_by_bucket(contexts)
        answers = gather(shared.sort_by("bucket"), "answers", "u1")
        # Anchors are odd; an even one says that very many parts have it.
        told = np.sort(keys[answers > 0] - (answers[answers > 0] > 1))
        contexts.keep(member(contexts.keys, told | np.uint64(1)) | member(contexts.keys, repeated(contexts.keys)))
        owner, begin, end = contexts.bounds()
        names, first = np.unique(contexts.names(begin, end), return_index=True)
        anchors = contexts.keys[first]
        crowded = member(anchors - np.uint64(1), told)
        return messages(
            key[0].as_py(),
            mix(np.where(crowded, names, anchors)) % np.uint64(parts),
            keys=names,
            anchors=np.where(crowded, CROWDED, anchors),
            ids=contexts.ids[owner[first]].astype(np.int64),
        )

    def first_contexts(rows: pa.Table) -> pa.Table:
        names, anchors, ids = (gather(rows, *c) for c in (("keys", "u8"), ("anchors", "u8"), ("ids", "i8")))
        order = np.lexsort((ids, names))
        later = np.zeros(len(names), bool)
        later[order[1:]] = names[order[1:]] == names[order[:-1]]
        found, different = np.unique(anchors[~later], return_counts=True)
        crowded = ~later & ((anchors == CROWDED) | member(anchors, found[different > crowd]))
        contested = ~later & ~crowded & member(anchors, found[different > 1])
        masks = np.where(later, ALL, UNKNOWN)
        return mark(rows, names, masks, later | contested).append_column("crowded", mark(rows, names, masks, crowded)["keys"])

    def send_bytes(key: tuple, rows: pa.Table, marked: pa.Table) -> pa.Table:
        contexts = Contexts(rows, id_column, text_column, length)
        names, masks = gather(marked, "keys", "u8"), gather(marked, "masks", "u4")
        owner, begin, end = contexts.bounds()
        around_anchors = contexts.names(begin, end)
        crowded = member(around_anchors, np.sort(gather(marked, "crowded", "u8")))
        found, first = np.unique(around_anchors, return_index=True)
        wanted = member(found, np.sort(names[masks == UNKNOWN]))
        found, first = found[wanted], first[wanted]
        at, begin, end = contexts.at[first], begin[first], end[first]
        data = np.concatenate([contexts.texts.data, np.zeros(around, np.uint8)])
        source = (at - reach)[:, None] + np.arange(around)
        inside = (source >= begin[:, None]) & (source < end[:, None])
        starts, strings, holders = contexts.strings(crowded)
        strings, once = np.unique(strings, return_index=True)
        single = np.zeros((len(once), around), np.uint8)
        single[:, :length] = data[starts[once, None] + np.arange(length)]
        # A match is sent like surroundings that hold nothing else.
        matches = messages(
            key[0].as_py(),
            mix(strings) % np.uint64(parts),
            keys=strings,
            anchors=strings,
            ids=holders[once].astype(np.int64),
            edges=np.tile(np.array([0, length], np.uint8), (len(once), 1)),
            around=single,
        )
        surroundings = messages(
            key[0].as_py(),
            mix(contexts.keys[first]) % np.uint64(parts),
            keys=found,
            anchors=contexts.keys[first],
            ids=contexts.ids[owner[first]].astype(np.int64),
            edges=np.stack([begin - at + reach, end - at + reach], axis=1).astype(np.uint8),
            around=np.where(inside, data[np.maximum(source, 0)], 0).astype(np.uint8),
        )
        return pa.concat_tables([surroundings, matches])

    def earlier_strings(rows: pa.Table) -> pa.Table:
        names, anchors, ids = (gather(rows, *c) for c in (("keys", "u8"), ("anchors", "u8"), ("ids", "i8")))
        edges, text = gather(rows, "edges", "u1").reshape(-1, 2), gather(rows, "around", "u1").reshape(-1, around)
        masks = earlier_starts(anchors, ids, edges, text, length)
        return mark(rows, names, masks, masks > 0)

    def cut(key: tuple, rows: pa.Table, earlier: pa.Table) -> pa.Table:
        contexts = Contexts(rows, id_column, text_column, length)
        owner, begin, end = contexts.bounds()
        names = contexts.names(begin, end)
        known, masks = gather(earlier, "keys", "u8"), gather(earlier, "masks", "u4")
        known, masks = known[masks != UNKNOWN], masks[masks != UNKNOWN]
        order = np.argsort(known)
        mask = np.zeros(len(names), np.uint32)
        told = member(names, known[order])
        mask[told] = masks[order][np.searchsorted(known[order], names[told])]
        # Of equal surroundings in one part, only the first document's can be new.
        _, first, same = np.unique(names, return_index=True, return_inverse=True)
        ids = contexts.ids[owner]
        mask[ids != ids[first[same]]] = ALL
        begins, strings, holders = contexts.strings(member(names, np.sort(gather(earlier, "crowded", "u8"))))
        _, first, same = np.unique(strings, return_index=True, return_inverse=True)
        starts = [begins[member(strings, known[order]) | (holders != holders[first[same]])]]
        for shift in range(reach + 1):
            start = contexts.at - reach + shift
            starts.append(start[(mask >> np.uint32(shift) & 1 > 0) & (start >= begin) & (start + length <= end)])
        data, offsets = contexts.texts
        gone = covered(np.concatenate(starts), length, len(data))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edge = offsets[(offsets > 0) & (offsets < len(data))]
        opens[edge] = gone[edge]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
        kept = data[~gone]
        sizes = np.diff(offsets) - np.diff(removed)
        at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        column = pa.BinaryArray.from_buffers(
            pa.binary(), len(sizes), [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(kept))]
        )
        out = contexts.docs.select([f.name for f in others]).append_column("kept", column)
        for name, values in zip(RESULTS[1:], (np.diff(offsets), np.diff(removed), np.diff(spans))):
            out = out.append_column(name, pa.array(values.astype(np.int64)))
        return out

    anchors = dealt.groupBy(PART).applyInArrow(ask_anchors, "bucket int, part int, keys binary")
    shared = anchors.groupBy("bucket").applyInArrow(shared_anchors, "bucket int, part int, answers binary")
    asked = (
        dealt.groupBy(PART)
        .cogroup(shared.groupBy("part"))
        .applyInArrow(ask_contexts, "bucket int, part int, keys binary, anchors binary, ids binary")
    )
    marked = asked.groupBy("bucket").applyInArrow(
        first_contexts, "part int, keys binary, masks binary, crowded binary"
    )
    sent = (
        dealt.groupBy(PART)
        .cogroup(marked.groupBy("part"))
        .applyInArrow(
            send_bytes,
            "bucket int, part int, keys binary, anchors binary, ids binary, edges binary, around binary",
        )
    )
    earlier = sent.groupBy("bucket").applyInArrow(earlier_strings, "part int, keys binary, masks binary")
    told = marked.union(earlier.withColumn("crowded", F.lit(b"")))
    return dealt.groupBy(PART).cogroup(told.groupBy("part")).applyInArrow(cut, schema)


def gather(rows: pa.Table, name: str, kind: str) -> np.ndarray:
    """All entries of a message column in one array."""
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def mark(rows: pa.Table, names: np.ndarray, masks: np.ndarray, told: np.ndarray) -> pa.Table:
    """Send each part the masks of those of its keys that ``told`` marks."""
    ends = np.cumsum([len(x) // 8 for x in rows["keys"].to_pylist()])[:-1]
    parts = [np.split(x, ends) for x in (names, masks, told)]
    keys = [k[t].tobytes() for k, _, t in zip(*parts)]
    values = [m[t].tobytes() for _, m, t in zip(*parts)]
    return pa.table({"part": rows["part"], "keys": pa.array(keys, pa.binary()), "masks": pa.array(values, pa.binary())})


def earlier_starts(anchors: np.ndarray, ids: np.ndarray, edges: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Per surroundings of an anchor, which strings smaller ids have as well.

    Bit i stands for the string that begins at byte i.
    """
    reach = text.shape[1] - length
    _, group = np.unique(anchors, return_inverse=True)
    shift = np.arange(reach + 1)
    row, start = np.nonzero((shift >= edges[:, :1]) & (shift + length <= edges[:, 1:]))
    # Equal strings hold the anchor at the same place, so each place is sorted by itself.
    place = group[row] * (reach + 1) + start
    suffixes = Suffixes(text.ravel(), length)
    hashes = mix(suffixes.hashes(row * text.shape[1] + start) ^ mix(place.astype(np.uint64)))
    # A string whose hash nothing shares needs no sorting.
    order = np.flatnonzero(member(hashes, repeated(hashes)))
    order = order[np.argsort(place[order], kind="stable")]
    row, start, place = row[order], start[order], place[order]
    found = suffixes.classes(row * text.shape[1] + start, place)
    smallest = np.full(found.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, found, ids[row])
    earlier = smallest[found] < ids[row]
    masks = np.zeros(len(ids), np.uint32)
    np.bitwise_or.at(masks, row[earlier], np.uint32(1) << start[earlier].astype(np.uint32))
    return masks
