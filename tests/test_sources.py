"""CSV files and SQL views."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.sources.csv_files import read_csv
from flowlens.sources.sql import sql_query


def test_read_csv_maps_header_tokens_and_types(spark):
    # Made-up upload with an accented header, CRLF line ends and odd values.
    text = (
        "ID,Origen,Destino,Año,Razón,PIB_Origen,PIB_Destino,Tasa_Desempleo_Origen,"
        "Tasa_Desempleo_Destino,Nivel_Educativo_Origen,Nivel_Educativo_Destino,"
        "Población_Origen,Población_Destino\r\n"
        '1,"Côte, Nord", Mareth ,2001,economic,10,20,1.5,2.5,9.0,10.0,100,200\r\n'
        "2,A,,2002,NA,NA,20,nan,2.5,9.0,10.0,100,200\r\n"
    )
    folder = tempfile.mkdtemp(prefix="flowlens-test-csv-")
    path = os.path.join(folder, "upload.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    df = read_csv(spark, path)
    types = dict(df.dtypes)
    assert types["id"] == "bigint" and types["gdp_origin"] == "bigint" and types["unemployment_origin"] == "double"
    assert types["population_destination"] == "bigint" and types["origin"] == "string"
    rows = {r["id"]: r for r in df.collect()}
    assert rows[1]["origin"] == "Côte, Nord" and rows[1]["destination"] == " Mareth "
    assert rows[2]["destination"] is None and rows[2]["reason"] is None and rows[2]["gdp_origin"] is None
    assert rows[2]["unemployment_origin"] is None


def test_read_csv_keeps_lines_that_do_not_fit(spark):
    # Made-up upload with a surplus field and a word in a numeric column.
    folder = tempfile.mkdtemp(prefix="flowlens-test-csv-")
    path = os.path.join(folder, "upload.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("a,b\n1,2\n3,4,5\nx,6\n7\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    rejected = os.path.join(folder, "rejected")
    good = read_csv(spark, path, schema, rejected=rejected)
    assert sorted(map(tuple, good.collect())) == [(1, 2), (7, None)]
    bad = {r["line"]: r["reason"] for r in spark.read.parquet(rejected).collect()}
    assert bad == {"3,4,5": "too many fields", "x,6": "wrong type in a"}
    with pytest.raises(Exception, match="too many fields|wrong type"):
        read_csv(spark, path, schema).collect()


def test_sql_query_over_a_view(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "origin string")
    got = sql_query(df, "flows_view", "SELECT origin, count(*) AS n FROM flows_view GROUP BY origin ORDER BY n DESC")
    assert [tuple(r) for r in got.collect()] == [("a", 2), ("b", 1)]
    assert got.where(F.col("n") > 5).count() == 0
