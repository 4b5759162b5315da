"""Reject texts whose statistics are far from those of their source.

Every language and source gets a robust centre and covariance of text
statistics by the minimum-covariance-determinant method: starting from
medians, keep the share of documents nearest to the centre, estimate again
from those, and repeat. Odd documents thus can't hide themselves by moving
the estimate. Each repetition is an aggregation over all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.layout import without
from flowlens.llm.words import (
    LINE_ENDS,
    Texts,
    covered,
    member,
    mix,
    range_hashes,
    repeated,
    slices,
    split_words,
    window_fits,
    window_hashes,
)
from flowlens.session import checkpointed

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
RESULTS = (*COUNTS[:5], "base_failed", "distance", "kept")
REPEAT_WINDOW = 8
# Statistics that enter the distance, each with the least standard deviation
# that counts as one: differences below it are no sign of bad text. Repetition
# has a share of 1 at most, and repeated words what the base rules let pass, so
# only small deviations let either reach the limit by itself.
STATISTICS = {
    "ln(n_words + 1)": 0.7,
    "word_chars / greatest(n_words, 1)": 0.5,
    "sqrt(n_symbols / greatest(word_chars, 1))": 0.06,
    "sqrt(n_dup_lines / greatest(n_lines, 1))": 0.1,
    "sqrt(n_repeat_words / greatest(n_words, 1))": 0.07,
}
SIZE = len(STATISTICS)


def count_features(batches):
    """(id, counts) of each text; see :func:`judge_quality` for their meaning."""
    for batch in (part for whole in batches for part in slices(whole, 1)):
        texts = Texts.of(batch.column(1))
        words = split_words(texts)
        owner = words.text_of()
        n = batch.num_rows
        hashes = range_hashes(texts.data, words.start, words.end)
        letters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int32)])
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[texts.data], dtype=np.int32)])
        fits = np.flatnonzero(window_fits(words, REPEAT_WINDOW))
        keys = mix(window_hashes(hashes, REPEAT_WINDOW)[fits] ^ mix(owner[fits].astype(np.uint64)))
        again = covered(fits[member(keys, repeated(keys))], REPEAT_WINDOW, len(hashes))
        lines = split_words(texts, LINE_ENDS)
        first = np.searchsorted(words.start, lines.start)
        full = np.append(words.start, len(texts.data))[first] < lines.end
        line_owner = lines.text_of()[full]
        line_keys = range_hashes(texts.data, lines.start, lines.end)[full]
        line_keys = mix(line_keys ^ mix(line_owner.astype(np.uint64)))
        seen = np.ones(len(line_keys), bool)
        seen[np.unique(line_keys, return_index=True)[1]] = False
        counts = [
            np.diff(words.first),
            np.bincount(owner, letters[words.end] - letters[words.start], n),
            np.diff(symbols[texts.offsets]),
            np.bincount(line_owner[seen], minlength=n),
            np.bincount(owner[again], minlength=n),
            np.bincount(line_owner, minlength=n),
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c.astype(np.int64)) for c in counts)], ["id", *COUNTS]
        )


def squared_distance() -> Column:
    """The Mahalanobis distance of ``x`` from ``centre`` under ``inverse``."""
    gap = [F.get("x", F.lit(i)) - F.get("centre", F.lit(i)) for i in range(SIZE)]
    terms = [gap[i] * gap[j] * F.get("inverse", F.lit(i * SIZE + j)) for i in range(SIZE) for j in range(SIZE)]
    return sum(terms[1:], terms[0])


def chi_square_quantile(deviations: float) -> float:
    """The chi-square quantile that lies as far out as a normal one, by Wilson and Hilferty."""
    spread = 2 / (9 * SIZE)
    return SIZE * (1 - spread + deviations * spread**0.5) ** 3


def invert_covariances(batches):
    """Per group the inverse and the log determinant of its floored covariance."""
    floors = np.diag(np.square(list(STATISTICS.values())))
    for batch in batches:
        if batch.num_rows:
            covariance = np.array(batch.column(2).to_pylist(), float).reshape(-1, SIZE, SIZE) + floors
            inverse = np.linalg.inv(covariance).reshape(-1, SIZE * SIZE)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(list(inverse)), pa.array(np.linalg.slogdet(covariance)[1])],
                ["group", "centre", "inverse", "spread"],
            )


def estimates(groups: DataFrame) -> DataFrame:
    """From (group, centre, covariance) to stored (group, centre, inverse, spread)."""
    kinds = "group long, centre array<double>, inverse array<double>, spread double"
    return checkpointed(groups.mapInArrow(invert_covariances, kinds))


def robust_estimates(points: DataFrame, share: float, steps: int) -> DataFrame:
    """Minimum-covariance-determinant estimates for the (group, x) rows."""
    quartiles = [F.percentile_approx(F.get("x", F.lit(i)), [0.25, 0.5, 0.75], 1000) for i in range(SIZE)]
    start = points.groupBy("group").agg(*[q.alias(f"q{i}") for i, q in enumerate(quartiles)])
    zero = F.lit(0.0)
    # A normal distribution's quartiles lie 1.349 standard deviations apart.
    diagonal = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) for i in range(SIZE)]
    now = estimates(
        start.select(
            "group",
            F.array(*[F.col(f"q{i}")[1] for i in range(SIZE)]).alias("centre"),
            F.array(*[diagonal[i] if i == j else zero for i in range(SIZE) for j in range(SIZE)]).alias("covariance"),
        )
    )
    means = [F.avg(F.get("x", F.lit(i))) for i in range(SIZE)]
    pairs = [
        F.covar_pop(F.get("x", F.lit(min(i, j))), F.get("x", F.lit(max(i, j)))) for i in range(SIZE) for j in range(SIZE)
    ]
    for _ in range(steps):
        measured = points.join(now, "group").select("group", "x", squared_distance().alias("d"))
        # Stored, so that Spark knows its size and need not shuffle large groups.
        cuts = checkpointed(measured.groupBy("group").agg(F.percentile_approx("d", share, 1000).alias("cut")))
        nearest = measured.join(cuts, "group").where("d <= cut")
        new = estimates(
            nearest.groupBy("group").agg(F.array(*means).alias("centre"), F.array(*pairs).alias("covariance"))
        )
        change = new.join(now.select("group", F.col("spread").alias("before")), "group").agg(
            F.max(F.abs(F.col("spread") - F.col("before")))
        )
        now = new
        if (change.first()[0] or 0) < 0.01:
            break
    return now


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, ...] = ("lang", "source"),
    least_words: int = 20,
    most_repeated: int = 30,
    share: float = 0.75,
    deviations: float = 6.0,
    least_group: int = 100,
    steps: int = 10,
) -> DataFrame:
    """Count features of every text and tell which texts to keep.

    Adds ``n_words``; ``word_chars``, the code points in words;
    ``n_symbols``, characters among ``#*$%&|<>``; ``n_dup_lines``, lines with
    a word that equal an earlier line; ``n_repeat_words``, words in windows
    of eight that occur twice or more in the text; ``base_failed``, for
    fewer than ``least_words`` words or more than ``most_repeated`` percent
    repeated ones; ``distance``, from the group's robust centre; ``kept``.
    Input columns of these names are replaced.

    Texts that pass the base rules are rejected if they lie further out than
    ``deviations`` standard deviations of a normal distribution would. The
    estimates rest on the texts that pass. Groups with fewer than
    ``least_group`` of them are judged together. A missing group value is a
    group of its own; missing texts have no words and fail. Rows without an id
    are kept without being judged.
    """
    docs = without(docs, *RESULTS)
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    counted = texts.mapInArrow(count_features, f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)).distinct()
    groups = docs.select(docs[id_column].alias("id"), F.xxhash64(*[docs[c] for c in group_columns]).alias("group"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = checkpointed(
        counted.join(groups.distinct(), "id")
        .withColumn("base_failed", failed)
        .withColumn("x", F.array(*[F.expr(s).cast("double") for s in STATISTICS]))
    )
    passed = rows.where("not base_failed").select("id", "group", "x")
    small = passed.groupBy("group").count().where(F.col("count") < least_group).select("group", F.lit(True).alias("small"))
    points = checkpointed(
        passed.join(small, "group", "left").select(
            "id", F.when(F.col("small"), F.lit(0).cast("long")).otherwise(F.col("group")).alias("group"), "x"
        )
    )
    measured = points.join(robust_estimates(points, share, steps), "group").withColumn("d", squared_distance())
    # The nearest documents alone look too much alike; their median sets the scale.
    scale = checkpointed(
        measured.groupBy("group").agg(
            F.greatest(F.percentile_approx("d", 0.5, 1000) / chi_square_quantile(0), F.lit(1.0)).alias("scale")
        )
    )
    distance = measured.join(scale, "group").select("id", F.sqrt(F.col("d") / F.col("scale")).alias("distance"))
    limit = chi_square_quantile(deviations) ** 0.5
    verdict = rows.join(distance.distinct(), "id", "left").select(
        F.col("id").alias("__id"), *COUNTS[:5], "base_failed", "distance", F.coalesce(F.col("distance") <= limit, F.lit(False)).alias("kept")
    )
    judged = docs.join(verdict, docs[id_column] == verdict["__id"], "left").drop("__id")
    return judged.withColumn("kept", F.coalesce("kept", F.lit(True)))
