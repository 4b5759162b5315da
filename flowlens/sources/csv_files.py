"""Reading delivered CSV files into typed record tables.

Spark's CSV reader splits fields (quotes, doubled quotes, embedded commas)
with every column read as text; the missing-value tokens of
:mod:`flowlens.sources.csv_lines` then become NULL and the text is typed
with ``try_cast``. Without a schema, each column's type is inferred in one
aggregation: bigint if every value casts to a long, else double if every
value casts to a double, else string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import qcol
from flowlens.schema import RECORD_COLUMNS
from flowlens.session import checkpointed
from flowlens.sources.csv_lines import FIELD_OPTIONS, HEADER_FIELDS, MISSING_TOKENS, to_type

_HEADER_NAMES = dict(zip(HEADER_FIELDS, RECORD_COLUMNS))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Every field as text, exactly as written (no trimming, no NULL
    mapping); the accented header is renamed to record column names.

    ``_extra`` holds the first field past the header's last, and ``_line``
    the line itself.
    """
    reader = spark.read.options(**FIELD_OPTIONS, header=True, encoding="UTF-8", multiLine=multi_line)
    names = [name.lstrip("\ufeff").rstrip("\r") for name in reader.csv(path).columns]
    columns = [_HEADER_NAMES.get(name, name) for name in names]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "_extra", "_line"]])
    rows = reader.options(columnNameOfCorruptRecord="_line").schema(schema).csv(path)
    # The reader keeps the line of every row but those that have just one field more.
    fields = F.struct(*[qcol(c) for c in [*columns, "_extra"]])
    return rows.withColumn("_line", F.coalesce("_line", F.to_csv(fields)))


def _as_value(name: str):
    c = qcol(name)
    return F.when(c.isNull() | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def infer_types(text: DataFrame) -> T.StructType:
    """bigint / double / string per column from one aggregation."""
    aggs = []
    for i, name in enumerate(text.columns):
        v = _as_value(name)
        aggs += [
            F.count_if(v.isNotNull() & v.try_cast("bigint").isNull()).alias(f"_l{i}"),
            F.count_if(v.isNotNull() & v.try_cast("double").isNull()).alias(f"_d{i}"),
        ]
    row = text.agg(*aggs).collect()[0]
    fields = []
    for i, name in enumerate(text.columns):
        if row[f"_l{i}"] == 0:
            dtype: T.DataType = T.LongType()
        elif row[f"_d{i}"] == 0:
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = False,
    rejected: str | None = None,
) -> DataFrame:
    """Typed rows of the CSV file(s) at ``path``; a missing path raises.

    A line with more fields than the header, or with text that does not fit
    its column's type, is written to the table ``rejected`` with the reason.
    Without such a table the read fails at that line, so no value is lost.
    """
    text = read_csv_text(spark, path, multi_line)
    schema = schema or infer_types(text.drop("_extra", "_line"))
    typed = {f.name: to_type(_as_value(f.name), f.dataType) for f in schema.fields}
    wrong = [F.when(_as_value(c).isNotNull() & v.isNull(), F.lit(f"wrong type in {c}")) for c, v in typed.items()]
    reason = F.coalesce(F.when(F.col("_extra").isNotNull(), F.lit("too many fields")), *wrong)
    if rejected is None:
        checked = text.where(F.when(reason.isNull(), True).otherwise(F.raise_error(F.concat(reason, F.lit(": "), "_line"))))
        return checked.select(*[v.alias(c) for c, v in typed.items()])
    judged = checkpointed(text.withColumn("_reason", reason))
    bad = judged.where("_reason is not null").select(F.col("_line").alias("line"), F.col("_reason").alias("reason"))
    bad.write.mode("overwrite").parquet(rejected)
    return judged.where("_reason is null").select(*[v.alias(c) for c, v in typed.items()])
