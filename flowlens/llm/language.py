"""Tell languages apart by character models.

Each language gets an interpolated Kneser-Ney model over letters and word
gaps. The models of all languages share sorted arrays of hashed n-grams, so
one search finds a letter's probability in every language. A document belongs
to the language with the lowest mean surprise per letter. It is rejected if
even that surprise lies far above what held-back documents of the language
showed.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.layout import without
from flowlens.llm.words import mix

UNKNOWN = "und"
ORDER = 4
START, GAP = 1, 32
BATCH_LETTERS = 1 << 19
RESULTS = ("lang_pred", "score", "rejected")


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Per code point a 16-bit code: letters their own, all else a gap.

    Letters beyond the basic plane share the codes of its private area.
    """
    codes = np.full(0x110000, GAP, np.uint16)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()], np.uint32)
    codes[letters] = np.where(letters < 0x10000, letters, 0xE000 + letters % 6400)
    codes[START] = START
    return codes


def letter_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``ORDER``-gram that ends at each letter or gap, packed in 64 bits.

    Also returns where each text's grams begin, and its number of letters.
    """
    lead = chr(START) * (ORDER - 1)
    clean = [lead + (t or "").lower().replace(chr(START), " ") for t in texts]
    points = np.frombuffer("".join(clean).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letter_codes()[points]
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != GAP) | (codes[:-1] > GAP)
    ends = np.cumsum([0, *map(len, clean)])
    ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    codes = codes[kept].astype(np.uint64)
    grams = codes.copy()
    for back in range(1, ORDER):
        grams[back:] |= codes[:-back] << np.uint64(16 * back)
    real = codes != START
    letters = np.concatenate([[0], np.cumsum(codes > GAP)])
    first = np.concatenate([[0], np.cumsum(real)])[ends]
    return grams[real], first, np.diff(letters[ends])


class Level(NamedTuple):
    """Log probabilities of one order's n-grams, and what a context leaves to
    the order below; a row per hash, a column per language."""

    grams: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


class LanguageModels(NamedTuple):
    languages: list[str]
    levels: list[Level]
    #: A text is rejected if its surprise exceeds ``centre`` by more than
    #: ``limit`` over the root of its number of letters.
    centre: np.ndarray
    limit: np.ndarray

    def surprise(self, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean negative log probability per text and language.

        Texts repeat most of their grams, so each different one is looked up once.
        """
        different = pa.array(grams).dictionary_encode()
        at = different.indices.to_numpy()
        chance = self.log_chance(different.dictionary.to_numpy())
        means = np.empty((len(first) - 1, len(self.languages)))
        for language in range(len(self.languages)):
            sums = np.zeros(len(grams) + 1)
            np.cumsum(chance[:, language][at], dtype=np.float64, out=sums[1:])
            means[:, language] = -(sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
        return means

    def log_chance(self, grams: np.ndarray) -> np.ndarray:
        """The log probability of each gram's last letter in every language."""
        total = np.full((len(grams), len(self.languages)), 0, np.float32)
        open_ = np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            level = self.levels[order - 1]
            gram = grams[open_] & np.uint64((1 << 16 * order) - 1)
            found, at = search(level.grams, mix(gram))
            total[open_[found]] += level.chance[at[found]]
            open_, gram = open_[~found], gram[~found]
            known, at = search(level.contexts, mix(gram >> np.uint64(16)))
            total[open_[known]] += level.left[at[known]]
        total[open_] -= np.float32(np.log(65536))
        return total


def search(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values the ordered array has, and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values, at


def build_levels(language: np.ndarray, grams: np.ndarray, counts: np.ndarray, n: int) -> list[Level]:
    """Kneser-Ney models from (language, gram, count) of the highest order."""
    seen = {ORDER: (language, grams, counts.astype(float))}
    for order in range(ORDER - 1, 0, -1):
        above, gram, _ = seen[order + 1]
        # A shorter gram counts once for each different letter before it.
        pairs = np.stack([above.astype(np.uint64), gram & np.uint64((1 << 16 * order) - 1)])
        types, many = np.unique(pairs, axis=1, return_counts=True)
        seen[order] = (types[0].astype(np.int64), types[1], many.astype(float))
    levels: list[Level] = []
    for order in range(1, ORDER + 1):
        lang, gram, count = seen[order]
        keys = np.unique(gram)
        contexts = np.unique(gram >> np.uint64(16))
        row, context = np.searchsorted(keys, gram), np.searchsorted(contexts, gram >> np.uint64(16))
        table, total, kinds = np.zeros((len(keys), n)), np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
        table[row, lang] = count
        np.add.at(total, (context, lang), count)
        np.add.at(kinds, (context, lang), 1)
        once, twice = ((table == k).sum(axis=0) for k in (1, 2))
        discount = np.clip(np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5), 0.1, 0.9)
        left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        under = np.searchsorted(contexts, keys >> np.uint64(16))
        if order == 1:
            below = np.full((len(keys), n), 1 / 65536)
        else:
            _, at = search(levels[-1].grams, mix(keys & np.uint64((1 << 16 * (order - 1)) - 1)))
            below = np.exp(levels[-1].chance[at])
        chance = np.maximum(table - discount, 0) / np.maximum(total[under], 1) + left[under] * below
        levels.append(Level(*ordered_by_hash(keys, np.log(chance)), *ordered_by_hash(contexts, np.log(left))))
    return levels


def ordered_by_hash(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(keys)
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)


def batches_of(column: pa.Array):
    """The column's texts in lists of bounded length."""
    texts, size = [], 0
    for text in column:
        text = text.as_py()
        if texts and size + len(text or "") > BATCH_LETTERS:
            yield texts
            texts, size = [], 0
        texts.append(text)
        size += len(text or "")
    if texts:
        yield texts


def count_grams(batches):
    for batch in batches:
        languages = batch.column(0).to_numpy(zero_copy_only=False)
        for language in dict.fromkeys(languages):
            for texts in batches_of(batch.column(1).filter(pa.array(languages == language))):
                grams, counts = np.unique(letter_grams(texts)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )


def train_language_models(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    sample_rows: int = 4000,
    slack: float = 2.0,
    leeway: float = 1.0,
) -> LanguageModels | None:
    """Fit a model for every language of the labelled rows.

    About ``sample_rows`` rows of each language take part, chosen by a hash
    of their text; a fifth of them is held back for the limit of rejection.
    That limit is ``slack`` times the excess surprise that one in a thousand
    held-back rows reaches, which shrinks with the root of a text's length,
    plus ``leeway`` for texts of mixed content. Rows without text or language are skipped. The
    result is ``None`` if no row remains.
    """
    rows = labelled.select(
        labelled[lang_column].cast("string").alias("lang"), labelled[text_column].alias("text")
    ).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    chance = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_rows / sizes[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.withColumn("draw", draw / chance[F.col("lang")]).where("draw < 1")
    counts = (
        sample.where("draw < 0.8 or draw is null")
        .select("lang", "text")
        .mapInArrow(count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if not counts.num_rows:
        return None
    number = np.searchsorted(np.array(languages, object), counts["lang"].to_numpy())
    levels = build_levels(
        number.astype(np.int64), counts["gram"].to_numpy().view(np.uint64), counts["n"].to_numpy(), len(languages)
    )
    open_end = np.full(len(languages), np.inf)
    models = LanguageModels(languages, levels, np.zeros(len(languages)), open_end)
    held = identify_languages(sample.where("draw >= 0.8").select("lang", "text"), models, keep_surprise=True)
    held = held.where("lang = lang_pred").select("lang", "surprise", "letters").toArrow()
    names, surprise, letters = (held[c].to_numpy() for c in ("lang", "surprise", "letters"))
    centre, limit = np.zeros(len(languages)), open_end.copy()
    for i, language in enumerate(languages):
        own = names == language
        if own.sum() >= 20:
            usual = np.median(surprise[own])
            centre[i] = usual + leeway
            limit[i] = slack * np.quantile((surprise[own] - usual) * np.sqrt(letters[own]), 0.999)
    return models._replace(centre=centre, limit=limit)


def identify_languages(
    docs: DataFrame, models: LanguageModels | None, text_column: str = "text", keep_surprise: bool = False
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row.

    ``score`` is the language's share of the likelihood over all languages.
    A text that is missing or has no letter gets ``und`` and score 0 and is
    rejected, as does every text if there are no models. Input columns of the
    result's names are replaced. ``keep_surprise`` also adds the mean
    ``surprise`` of the chosen language and the number of ``letters``.
    """
    extra = (("surprise", T.DoubleType()), ("letters", T.LongType())) if keep_surprise else ()
    docs = without(docs, *RESULTS, *(n for n, _ in extra))
    kinds = (("lang_pred", T.StringType()), ("score", T.DoubleType()), ("rejected", T.BooleanType()), *extra)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, t) for n, t in kinds)])
    column = docs.columns.index(text_column)

    def judge(batches):
        for batch in batches:
            parts = [judged(texts, models) for texts in batches_of(batch.column(column))]
            if parts:
                added = [pa.array(np.concatenate(x)) for x in zip(*parts)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added[: len(kinds)]], schema.names)

    return docs.mapInArrow(judge, schema)


def judged(texts: list[str | None], models: LanguageModels | None) -> tuple[np.ndarray, ...]:
    if models is None:
        n = len(texts)
        return np.full(n, UNKNOWN, object), np.zeros(n), np.ones(n, bool), np.zeros(n), np.zeros(n, np.int64)
    grams, first, letters = letter_grams(texts)
    surprise = models.surprise(grams, first)
    best = surprise.argmin(axis=1)
    lowest = surprise.min(axis=1)
    share = 1 / np.exp(np.maximum((lowest[:, None] - surprise) * np.diff(first)[:, None], -700)).sum(axis=1)
    none = letters == 0
    excess = (lowest - models.centre[best]) * np.sqrt(letters)
    names = np.array(models.languages, object)[best]
    names[none] = UNKNOWN
    return names, np.where(none, 0.0, share), none | (excess > models.limit[best]), lowest, letters.astype(np.int64)
