"""Account statements that suppliers send as files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vatlens.sources import files

STATEMENT = T.StructType([
    T.StructField("supplier", T.StringType()), T.StructField("invoice", T.StringType()), T.StructField("amount", T.DecimalType(28, 2)),
])


def read_statements(spark: SparkSession, folder: str, sep: str = ";") -> DataFrame:
    """(supplier, invoice, amount) of all statements directly in ``folder``.

    ``x.csv`` files have a header with the three names in this order, ``x.json`` files hold one
    array of objects. Ids and references stay text. A malformed file, a CSV file with another
    header or an amount that isn't a number fails the job with an error that names the file;
    empty CSV fields are null. A folder without statements gives no rows."""
    found = spark.createDataFrame([], STATEMENT)
    tables = [os.path.join(folder, n) for n in files.list_files(spark, folder, ".csv")]
    if tables:
        reader = spark.read.options(**files.CSV_READ_OPTIONS).options(sep=sep, mode="FAILFAST", enforceSchema="false")
        found = found.unionByName(reader.schema(STATEMENT).csv(tables))
    arrays = [os.path.join(folder, n) for n in files.list_files(spark, folder, ".json")]
    if arrays:
        found = found.unionByName(files.read_json_records(spark, arrays, STATEMENT).select("record.*"))
    return found
