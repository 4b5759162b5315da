"""Find licence notices inside texts.

A text is read in overlapping windows as long as the notices. MinHash bands
of a window lead to the notices that it may hold; there are as many bands as
it takes to find a notice that is present with high probability. The shingles
themselves then show how much of the notice is really there. Notices shorter
than a shingle are looked up whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.license_texts import LICENSE_TEXTS
from flowlens.llm.words import (
    LOWER_ASCII,
    Texts,
    Words,
    member,
    mix,
    range_hashes,
    seeds,
    slices,
    split_words,
    window_fits,
    window_hashes,
)

SHINGLE = 5
ROWS = 2
CERTAINTY = 0.999
# Letters and digits make words, as do all bytes beyond ASCII.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Notice(NamedTuple):
    name: str
    shingles: np.ndarray


class Scan(NamedTuple):
    """How to look for notices of one length."""

    length: int
    stride: int
    window: int
    bands: int
    keys: np.ndarray
    notices: np.ndarray


def words_of(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all texts and their hashes."""
    texts = Texts.of(column)
    texts = texts._replace(data=LOWER_ASCII[texts.data])
    words = split_words(texts, BREAKS)
    return words, range_hashes(texts.data, words.start, words.end)


def shingles_of(words: Words, hashes: np.ndarray, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All hashes of ``width`` words, which lie in one text, and the text of each."""
    found = window_hashes(hashes, width)
    return found, window_fits(words, width), words.text_of()[: len(found)]


def short_notices(names: list[str], words: Words, hashes: np.ndarray) -> dict[int, list[tuple[np.uint64, str]]]:
    """By number of words, the (hash, name) of each notice that has no shingle."""
    sizes = np.diff(words.first)
    short = {}
    for width in np.unique(sizes[(sizes > 0) & (sizes < SHINGLE)]).tolist():
        own = np.flatnonzero(sizes == width)
        keys = window_hashes(hashes, width)[words.first[own]]
        short[width] = [(key, names[i]) for key, i in zip(keys, own)]
    return short


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """Combine the minima (2 * bands, windows) to one key per band and window."""
    bands = len(lowest) // ROWS
    lowest = lowest.reshape(bands, ROWS, -1)
    return mix(lowest[:, 0] * seeds(1, 9)[0] + lowest[:, 1] + seeds(bands, 10)[:, None])


def plan_scans(notices: list[Notice], contained: float) -> list[Scan]:
    """One scan per length of notice, with enough bands for its least similarity."""
    scans = []
    for length in sorted({len(n.shingles) for n in notices}):
        stride = max(1, length // 4)
        window = -(-(length + stride - 1) // stride) * stride
        present = np.ceil(contained * length)
        similarity = present / (window + length - present)
        hit = similarity**ROWS
        bands = 1 if hit >= 1 else int(np.ceil(np.log(1 - CERTAINTY) / np.log(1 - hit)))
        own = np.array([i for i, n in enumerate(notices) if len(n.shingles) == length])
        lowest = np.stack(
            [(notices[i].shingles * seeds(ROWS * bands, 8)[:, None]).min(axis=1) for i in own], axis=1
        )
        keys = band_keys(lowest)
        order = np.argsort(keys, axis=1)
        scans.append(Scan(length, stride, window, bands, np.take_along_axis(keys, order, 1), own[order]))
    return scans


def candidates(scan: Scan, hashes: np.ndarray) -> set[tuple[int, int]]:
    """(first shingle, notice) of windows that share a band with a notice."""
    blocks = -(-len(hashes) // scan.stride)
    across = scan.window // scan.stride
    padded = np.full(blocks * scan.stride, np.uint64(2**64 - 1))
    lowest = np.empty((ROWS, max(blocks - across + 1, 1)), np.uint64)
    found = set()
    for band in range(scan.bands):
        for row, seed in enumerate(seeds(ROWS * scan.bands, 8)[ROWS * band : ROWS * (band + 1)]):
            padded[: len(hashes)] = hashes * seed
            least = padded.reshape(blocks, scan.stride).min(axis=1)
            lowest[row] = least[: lowest.shape[1]]
            for k in range(1, min(across, blocks)):
                np.minimum(lowest[row], least[k : k + lowest.shape[1]], out=lowest[row])
        keys = mix(lowest[0] * seeds(1, 9)[0] + lowest[1] + seeds(scan.bands, 10)[band])
        for window in np.flatnonzero(member(keys, scan.keys[band])):
            same = scan.keys[band] == keys[window]
            found.update((int(window) * scan.stride, int(i)) for i in scan.notices[band][same])
    return found


def find_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    texts: dict[str, list[str]] = LICENSE_TEXTS,
    contained: float = 0.8,
) -> DataFrame:
    """(id, license, containment) of every licence whose notice a text holds.

    A notice is there if a window has ``contained`` of its five-word shingles
    or more; ``containment`` is the largest such share over the licence's
    notices. A notice of fewer than five words is there if all its words follow
    each other. Words are runs of letters and digits, and A-Z count as small
    letters. Texts without a notice, and missing texts, give no row; repeated
    rows give repeated results.
    """
    wording = [(name, text) for name, notices in texts.items() for text in notices]
    words, hashes = words_of(pa.array([text for _, text in wording], pa.string()))
    short = short_notices([name for name, _ in wording], words, hashes)
    hashes, fits, owner = shingles_of(words, hashes)
    notices = [Notice(name, np.unique(hashes[fits & (owner == i)])) for i, (name, _) in enumerate(wording)]
    notices = [n for n in notices if len(n.shingles)]
    scans = plan_scans(notices, contained)

    def scan_texts(batches):
        for batch in (part for whole in batches for part in slices(whole, 1, 1 << 20)):
            words, single = words_of(batch.column(1))
            best: dict[tuple[int, str], float] = {}
            for width, wanted in short.items():
                hashes, fits, owner = shingles_of(words, single, width)
                hits = np.flatnonzero(fits & member(hashes, np.sort([key for key, _ in wanted])))
                for key, name in wanted:
                    best.update(((int(text), name), 1.0) for text in np.unique(owner[hits[hashes[hits] == key]]))
            hashes, fits, owner = shingles_of(words, single)
            # Shingles across texts match nothing.
            hashes = np.where(fits, hashes, mix(np.arange(len(hashes), dtype=np.uint64)))
            for scan in scans if len(hashes) else []:
                for first, i in candidates(scan, hashes):
                    wanted = notices[i].shingles
                    near = slice(max(first - scan.stride, 0), first + scan.window + scan.stride)
                    for text in np.unique(owner[near]):
                        there = np.unique(hashes[near][owner[near] == text])
                        share = member(there, wanted).sum() / len(wanted)
                        key = (int(text), notices[i].name)
                        if share >= contained:
                            best[key] = max(best.get(key, 0.0), float(share))
            rows = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([text for text, _ in rows], pa.int64())),
                    pa.array([name for _, name in rows], pa.string()),
                    pa.array([best[r] for r in rows], pa.float64()),
                ],
                ["id", "license", "containment"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(
        scan_texts, f"id {kind}, license string, containment double"
    )
    return found.select(F.col("id").alias(id_column), "license", "containment")
