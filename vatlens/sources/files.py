"""File sources and sinks: Parquet, delimited text and JSON record files.

Single-file outputs are written by Spark into a private staging folder under
the cluster's shared checkpoint folder and then moved into place with one
atomic rename that replaces an older file of the same name. The target folder
therefore never shows a partial file or a temporary folder, even when a run is
stopped part way; re-running simply replaces the file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatlens.session import work_folder

# Writer and reader options of the standard delimited-text dialect: fields that
# hold the separator, a double quote or a line break are quoted, inner quotes
# are doubled, white space is kept and NULL or empty text is an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

# Reader options that tell a quoted empty field (empty text) from an empty one (NULL):
# the NULL marker is set to a character that never occurs alone in a field.
CSV_EMPTY_TEXT_READ_OPTIONS = {"nullValue": "\u0000", "emptyValue": ""}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


# Hadoop file-system helpers, reached through the session's JVM so that every
# scheme the cluster is configured for (hdfs, s3a, abfs, file) works alike.

def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return _fs(spark, path).exists(_path(spark, path))


def size(spark: SparkSession, path: str) -> int:
    """Length of a file in bytes."""
    return _fs(spark, path).getFileStatus(_path(spark, path)).getLen()


def head(spark: SparkSession, path: str, size: int) -> bytes:
    """The first ``size`` bytes of a file, or all of a shorter one."""
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Names of the files directly in ``folder`` that end in ``suffix`` (sub-folders ignored)."""
    if not exists(spark, folder):
        return []
    statuses = _fs(spark, folder).listStatus(_path(spark, folder))
    names = [s.getPath().getName() for s in statuses if s.isFile()]
    return sorted(n for n in names if n.endswith(suffix) and not n.startswith((".", "_")))


def data_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    statuses = _fs(spark, folder).listStatus(_path(spark, folder))
    return [
        s.getPath().toString()
        for s in statuses
        if s.isFile() and s.getPath().getName().endswith(suffix) and not s.getPath().getName().startswith(("_", "."))
    ]


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename ``source`` to ``target``, replacing an existing ``target`` file."""
    jvm = spark._jvm
    fs = _fs(spark, target)
    fs.mkdirs(_path(spark, os.path.dirname(target.rstrip("/"))))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    rename_option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_option, 1)
    rename_options[0] = rename_option.OVERWRITE
    context.rename(_path(spark, source), _path(spark, target), rename_options)
    # A checksummed file system (the local one) moves the file's hidden checksum file
    # along with it; that file came from this run's staging output and is not part of
    # the result, so it is removed to leave exactly the target file.
    checksum = _path(spark, os.path.join(os.path.dirname(target), f".{os.path.basename(target)}.crc"))
    if fs.exists(checksum):
        fs.delete(checksum, False)


def write_text_file(spark: SparkSession, target: str, text: str = "") -> None:
    """Create (or replace) a small text file at ``target``, with its folder."""
    out = _fs(spark, target).create(_path(spark, target), True)
    out.write(bytearray(text.encode()))
    out.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    _fs(spark, folder).mkdirs(_path(spark, folder))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in ``folder``."""
    return sorted(s.getPath().getName() for s in _fs(spark, folder).listStatus(_path(spark, folder)) if s.isDirectory())


def remove_own_staging(spark: SparkSession, staging: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs = _fs(spark, staging)
    fs.delete(_path(spark, staging), True)


def _single_file(spark: SparkSession, df: DataFrame, target: str, suffix: str, write, stored: bool) -> str:
    staging = work_folder(spark, "staging")
    write((df.coalesce(1) if stored else df.repartition(1)).write.mode("overwrite"), staging)
    files = data_files(spark, staging, suffix)
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {staging}, found {len(files)}")
    move_into_place(spark, files[0], target)
    remove_own_staging(spark, staging)
    return target


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>``."""
    return spark.read.parquet(os.path.join(folder, name))


def write_parquet(df: DataFrame, path: str, single_file: bool = False, stored: bool = False) -> str:
    """Overwrite a Parquet output. With ``single_file`` the result is exactly one Parquet
    file at ``path``; the data is still computed in parallel and only the final write
    runs as one task. Say ``stored`` when ``df`` is a stored table as it is: the writing task
    then reads the table's files itself, and its rows aren't copied through a shuffle."""
    spark = df.sparkSession
    if not single_file:
        df.write.mode("overwrite").parquet(path)
        return path
    return _single_file(spark, df, path, ".parquet", lambda w, p: w.parquet(p), stored)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text, since delimited text holds only flat values."""
    nested = ("struct", "array", "map")
    return df.select(*[F.to_json(c).alias(c) if t.startswith(nested) else F.col(c) for c, t in df.dtypes])


def write_csv(
    df: DataFrame, path: str, sep: str = ",", single_file: bool = False, keep_empty_text: bool = False,
    stored: bool = False,
) -> str:
    """Overwrite delimited text with a header in the standard quoting dialect; ``single_file`` and
    ``stored`` are those of :func:`write_parquet`.

    NULL is an empty field. Empty text is an empty field too, unless
    ``keep_empty_text``: then it is written as ``""`` so that it reads back as empty
    text (see :data:`CSV_EMPTY_TEXT_READ_OPTIONS`)."""
    spark = df.sparkSession
    flat = _csv_ready(df)

    def write(w, p):
        w = w.options(**CSV_WRITE_OPTIONS).option("sep", sep).option("lineSep", "\n")
        if keep_empty_text:
            w = w.option("emptyValue", '""')
        w.csv(p)

    if not single_file:
        write(flat.write.mode("overwrite"), path)
        return path
    return _single_file(spark, flat, path, ".csv", write, stored)


def csv_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """A reader for delimited text of several columns in the standard dialect.

    A file can be read by many tasks at once only if each record is one line. The first line that
    breaks off within a quoted field has an odd number of quotes, so without such a line, and
    without carriage returns, the file is split; otherwise one task reads it."""
    text = F.col("value")
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    broken = spark.read.text(path, lineSep="\n").filter((quotes % 2 == 1) | text.contains("\r"))
    return spark.read.options(**CSV_READ_OPTIONS | {"multiLine": str(not broken.isEmpty()).lower()})


def file_name() -> Column:
    """The name of the file a row comes from, as the folder lists it; Spark gives it
    percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


# Written behind a file's text before it is parsed: whatever follows a file's array, or is
# missing at its end, keeps the parser from finding it.
_END = "end of the file, written by the reader"


def read_json_records(spark: SparkSession, paths: list[str], schema: T.StructType | None = None) -> DataFrame:
    """(file, pos, record): each element of each file's top-level array, as a struct of ``schema``
    with values assigned by key, or as JSON text.

    A file that is anything but one JSON array fails the job with an error that names it: an
    empty one, one that breaks off, one with text after its array, or one with a value that
    doesn't fit its column. An array file can't be split, so one task reads each file; the files
    are read side by side, each once."""
    for path in paths:  # Spark passes over files without text
        if size(spark, path) == 0:
            raise ValueError(f"{os.path.basename(path)} is not a JSON array of records")
    raw = spark.read.text(paths, wholetext=True).select(file_name().alias("file"), "value")
    element = schema or T.StringType()
    whole = T.StructType([T.StructField("records", T.ArrayType(element)), T.StructField(_END, T.BooleanType()), T.StructField("_wrong", T.StringType())])
    text = F.concat(F.lit('{"records":'), F.col("value"), F.lit(f',"{_END}":true}}'))
    parsed = F.from_json(text, whole, {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_wrong"})
    failed = F.raise_error(F.concat("file", F.lit(" is not a JSON array of records"))).cast(T.ArrayType(element))
    read = raw.select("file", parsed.alias("p"))
    fine = F.col("p")[_END] & F.col("p.records").isNotNull() & F.col("p._wrong").isNull()
    return read.select("file", F.posexplode(F.when(fine, F.col("p.records")).otherwise(failed)).alias("pos", "record"))


def csv_field(value: Column, sep: str = ",") -> Column:
    """One field of the standard delimited-text dialect: quoted, with inner quotes doubled,
    when it holds the separator, a quote or a line break; NULL becomes an empty field."""
    needs_quotes = value.contains(sep) | value.rlike('["\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(value), F.lit(""))
