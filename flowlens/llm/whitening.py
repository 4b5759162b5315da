"""Whiten embeddings with distributed block matrices.

Vectors are put on a grid of whole numbers first, so that counts, sums and
distances are exact. The distinct vectors, centred, form a block matrix; its
product with itself is the scatter matrix, small enough for one eigenvalue
decomposition. A second product projects every row on the leading axes, each
scaled to variance one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.layout import without
from flowlens.session import checkpointed

RESULTS = ("n_fit", "deviation", "whitened", "explained", "identity_error")
# Whole numbers up to here are exact as doubles.
EXACT = float(1 << 53)
GRID, AT = "__grid", "__at"


def on_grid(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """Usable rows with their vector in steps of 1 / ``scale`` and a row number.

    Shorter vectors are filled up with zeros.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < EXACT, F.lit(False)))
    rows = table.where(usable)
    dims = max(rows.agg(F.max(F.size(vector))).first()[0] or 0, 1)
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(dims - 1)),
        lambda i: F.coalesce(F.floor(F.get(F.col(vector), i).cast("double") * scale), F.lit(0)).cast("long"),
    )
    others = [table[f"`{c}`"] for c in table.columns if c != vector]
    return checkpointed(rows.select(*others, grid.alias(GRID), F.monotonically_increasing_id().alias(AT)))


def in_blocks(rows: DataFrame, height: int) -> DataFrame:
    """Pack vectors, as (block, row numbers, values) with up to ``height`` rows a block."""

    def pack(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, height):
                part = batch.slice(first, height)
                numbers, values = part.column(0).to_numpy(), part.column(1).flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({"numbers": [numbers.tobytes()], "grid": [values.tobytes()]})

    packed = rows.select(AT, GRID).mapInArrow(pack, "numbers binary, grid binary")
    numbered = packed.rdd.zipWithIndex().map(lambda row: (row[1], bytes(row[0][0]), bytes(row[0][1])))
    return checkpointed(rows.sparkSession.createDataFrame(numbered, "block long, numbers binary, grid binary"))


def centred(blocks: DataFrame, mean: np.ndarray, height: int) -> BlockMatrix:
    """The vectors minus their mean; the matrix is one block wide.

    Blocks may have fewer rows than ``height``, which products allow.
    """

    def matrix(row):
        values = np.frombuffer(row["grid"], np.int64).reshape(-1, len(mean)) - mean
        return (row["block"], 0), DenseMatrix(*values.shape, values.ravel(), isTransposed=True)

    return BlockMatrix(blocks.select("block", "grid").rdd.map(matrix), height, len(mean), blocks.count() * height, len(mean))


def product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``, with the sums over inner blocks dealt to ``splits`` tasks."""
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def principal_axes(scatter: np.ndarray, n: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """A column per leading axis, scaled to variance one, and each one's share of all variance."""
    values, axes = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = values > np.finfo(float).eps * len(scatter) * max(values[0], 1)
    return axes[:, varied] / np.sqrt(values[varied]), values[varied] / (np.trace(scatter) / n)


def whiten(
    table: DataFrame, vector_column: str = "embedding", components: int = 4, scale: int = 256, block: int = 1024
) -> DataFrame:
    """Project vectors on their leading principal axes, scaled to variance one.

    Vectors are rounded down to steps of 1 / ``scale``. Mean and covariance
    count each distinct vector once, so copies have no weight. Returns the rows
    without the vector, with ``n_fit`` (distinct vectors), ``deviation`` (the exact
    squared distance from the mean, in steps, times ``n_fit`` squared; missing
    where a long can't hold it), ``whitened`` and ``explained`` (an entry per axis,
    the axis of most variance first) and ``identity_error`` (how far the covariance of
    the whitened distinct vectors is from the identity at most). Input columns
    of these names are replaced.

    Rows whose vector is missing, or has an entry that is missing, not finite or
    beyond 2**53 steps, are left out. Shorter vectors are filled up with zeros.
    Axes without variance are left out, so equal vectors have empty results.
    """
    spark = table.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = on_grid(without(table, *(r for r in RESULTS if r != vector_column), GRID, AT), vector_column, scale)
    distinct = checkpointed(rows.groupBy(GRID).agg(F.min(AT).alias(AT)))
    sums = dict(distinct.select(F.posexplode(GRID)).groupBy("pos").agg(F.sum("col")).collect())
    total = [sums[i] for i in range(len(sums))]
    n = distinct.count()
    mean = np.array(total) / max(n, 1)
    whitening, explained = np.zeros((len(total), 0)), np.zeros(0)
    if n > 1:
        fit = centred(in_blocks(distinct, block), mean, block)
        scatter = product(fit.transpose(), fit, tasks).toLocalMatrix().toArray()
        whitening, explained = principal_axes(scatter, n, components)

    offsets = F.array(*[F.lit(s) for s in total]).cast("array<long>")
    deviation = F.aggregate(
        F.zip_with(GRID, offsets, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s)),
        F.lit(0).cast("long"),
        lambda sum_, d: F.try_add(sum_, F.try_multiply(d, d)),
    )
    result = rows.withColumn("n_fit", F.lit(n).cast("long")).withColumn("deviation", deviation).drop(GRID)
    if not len(explained):
        empty = F.array().cast("array<double>")
        result = result.withColumn("whitened", empty).withColumn("explained", empty)
        return result.withColumn("identity_error", F.lit(None).cast("double")).drop(AT)
    blocks = in_blocks(rows, block)
    axes = DenseMatrix(*whitening.shape, whitening.ravel("F"))
    axes = BlockMatrix(spark.sparkContext.parallelize([((0, 0), axes)], 1), len(total), len(explained))
    projected = checkpointed(by_row(product(centred(blocks, mean, block), axes, 1), blocks))
    entries = [F.col("whitened")[i] for i in range(len(explained))]
    errors = [
        F.abs(F.covar_pop(a, b) - float(i == j)) for i, a in enumerate(entries) for j, b in enumerate(entries) if i <= j
    ]
    error = max(projected.join(distinct.select(AT), AT).agg(*errors).first())
    return (
        result.join(projected, AT)
        .drop(AT)
        .withColumn("explained", F.array(*[F.lit(float(e)) for e in explained]))
        .withColumn("identity_error", F.lit(float(error)))
    )


def by_row(matrix: BlockMatrix, blocks: DataFrame) -> DataFrame:
    """A matrix's rows as arrays, each with the row number that its block had."""
    parts = matrix.blocks.map(lambda part: (part[0][0], np.ascontiguousarray(part[1].toArray()).tobytes()))
    parts = blocks.sparkSession.createDataFrame(parts, "block long, values binary")

    def unpack(batches):
        for batch in batches:
            for numbers, values in zip(batch.column(0), batch.column(1)):
                numbers = np.frombuffer(numbers.as_py(), np.int64)
                values = np.frombuffer(values.as_py(), float).reshape(len(numbers), -1)
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(list(values))], [AT, "whitened"])

    joined = blocks.select("block", "numbers").join(parts, "block").select("numbers", "values")
    return joined.mapInArrow(unpack, f"{AT} long, whitened array<double>")
