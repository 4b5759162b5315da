"""Column types of uploaded CSV files, inferred from their values.

Every file brings its own header. Columns of the same name should have the
same type in all files; where one file's values give another type, the file
was often exported differently or holds stray text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import checkpointed
from flowlens.sources.csv_lines import clean_line, field_count, split_fields, to_value
from flowlens.sources.parquet_store import write_parquet

INTEGER = r"^[+-]?[0-9]++$"
NUMBER = r"^[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?$"


def trimmed(text: Column) -> Column:
    """The text without white space around it."""
    return F.regexp_replace(text, r"^\s++|(?<!\s)\s++$", "")


def type_of(n_values: str, n_integers: str, n_numbers: str) -> Column:
    """The narrowest type that all counted values have; NULL without values."""
    return (
        F.when(F.col(n_values) == 0, F.lit(None))
        .when(F.col(n_integers) == F.col(n_values), "bigint")
        .when(F.col(n_numbers) == F.col(n_values), "double")
        .otherwise("string")
    )


def split_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The header fields of each file (file_name, names) and its data lines.

    Data lines are (file_name, line_no, line, fields, fits); ``fits`` is false if a
    line has more fields than its header, or its file has none. Short lines get NULLs for the rest.
    """
    text = lines.select("file_name", "line_no", clean_line(F.col("line")).alias("line"))
    heads = text.where("line_no = 1").withColumn("width", field_count(F.col("line")))
    widest = heads.agg(F.max("width")).first()[0] or 1
    split = split_fields(F.col("line"), widest)
    heads = heads.withColumn("_f", split)
    fields = F.array(*(F.col(f"_f._v{i}") for i in range(widest)))
    names = F.transform(F.slice(fields, 1, F.col("width").cast("int")), lambda name: F.coalesce(name, F.lit("")))
    heads = checkpointed(heads.select("file_name", names.alias("names")))
    data = text.where("line_no <> 1 and line <> ''").join(heads, "file_name", "left")
    fits = F.col("names").isNotNull() & (field_count(F.col("line")) <= F.size("names"))
    data = data.withColumn("fits", fits).withColumn("_f", split)
    values = F.transform(F.slice(fields, 1, F.size("names")), to_value)
    return heads, data.select("file_name", "line_no", "line", "names", values.alias("fields"), "fits")


def column_types(heads: DataFrame, data: DataFrame) -> DataFrame:
    """One row per file and header field, with the type of its own values and
    that of the values under this exact name in all files."""
    value = trimmed(F.col("value"))
    is_integer = value.rlike(INTEGER) & value.try_cast("bigint").isNotNull()
    counts = (
        data.where("fits")
        .select("file_name", F.posexplode("fields").alias("at", "value"))
        .groupBy("file_name", "at")
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.count_if(is_integer).alias("n_integers"),
            F.count_if(value.rlike(NUMBER)).alias("n_numbers"),
        )
    )
    columns = heads.select("file_name", F.posexplode("names").alias("at", "column_name"))
    columns = checkpointed(columns.join(counts, ["file_name", "at"], "left").fillna(0))
    tables = columns.groupBy("column_name").agg(*(F.sum(c).alias(f"all_{c}") for c in ("n_values", "n_integers", "n_numbers")))
    return columns.join(tables, "column_name").select(
        "file_name",
        (F.col("at") + 1).alias("position"),
        "column_name",
        type_of("n_values", "n_integers", "n_numbers").alias("inferred_type"),
        "n_values",
        "n_missing",
        type_of("all_n_values", "all_n_integers", "all_n_numbers").alias("table_type"),
    )


def named(name: str) -> Callable[[Column], Column]:
    """Whether the header field at a place has the name."""
    return lambda place: F.get("names", place) == name


def typed_table(types: DataFrame, data: DataFrame) -> DataFrame:
    """All accepted lines as one table: file, line number, and a column for each header name.

    A name that a file repeats, or that differs from another only in case, gets
    a number behind it, because a table's columns must differ. A name without
    values becomes a column of strings.
    """
    wanted = types.select("column_name", "table_type").distinct().orderBy("column_name").collect()
    most = types.groupBy("file_name", "column_name").count().groupBy("column_name").agg(F.max("count").alias("n"))
    repeats = {r["column_name"]: r["n"] for r in most.collect()}
    taken = {"file_name", "line_no"}
    columns = []
    for name, kind in wanted:
        places = F.filter(F.sequence(F.lit(0), F.size("names") - 1), named(name))
        for repeat in range(repeats[name]):
            title, number = name or "unnamed", 2
            while title.lower() in taken:
                title, number = f"{name or 'unnamed'}_{number}", number + 1
            taken.add(title.lower())
            text = F.get("fields", F.get(places, F.lit(repeat)))
            columns.append((trimmed(text).cast(kind) if kind in ("bigint", "double") else text).alias(title))
    return data.where("fits").select("file_name", "line_no", *columns)


def csv_schema_job(lines: DataFrame, out: str) -> DataFrame:
    """Infer the types of all files' columns; store them, the typed table and the rejected
    lines under ``out``, replacing earlier copies; return the types."""
    heads, data = split_files(lines)
    data = checkpointed(data)
    types = write_parquet(column_types(heads, data), f"{out}/types")
    write_parquet(typed_table(types, data), f"{out}/records")
    write_parquet(data.where("not fits").select("file_name", "line_no", "line"), f"{out}/rejected")
    return types
