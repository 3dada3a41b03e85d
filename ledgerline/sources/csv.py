"""Raw extracts delivered as headered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerline.functions.text import MISSING_TOKENS, quoted
from ledgerline.plans.cleaning import with_missing_as_null
from ledgerline.sources.csv_pieces import read_in_pieces

#: Marks the end of a row whose fields are counted.
_END = "\x03end"


def _extract_schema(*text_cols: str) -> StructType:
    """Text columns, then the record position and landing time."""
    return StructType([StructField(c, StringType()) for c in text_cols]
                      + [StructField("line_no", LongType()),
                         StructField("loaded_at", TimestampType())])


#: The order extract's columns: ids and fields stay text, so '007' stays '007'.
ORDER_EXTRACT_SCHEMA = _extract_schema("order_id", "customer_id", "product", "amount",
                                       "order_date", "status")
CUSTOMER_EXTRACT_SCHEMA = _extract_schema("customer_id", "name", "email", "region",
                                          "signup_date")
CATALOG_SCHEMA = StructType([StructField(c, StringType())
                             for c in ("product_id", "product_name", "category", "unit_price")])


def _check_files(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file. Absent input, and a file without a single byte, are errors that name the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise FileNotFoundError(f"file not found: {path}")
    files = [s for s in fs.listStatus(p) if s.isFile() and s.getPath().getName()[0] not in "._"]
    if not files:
        raise FileNotFoundError(f"no files in {path}")
    for file in files:
        if file.getLen() == 0:
            raise ValueError(f"file is empty: {file.getPath().toString()}")
    return max(file.getLen() for file in files)


def _piece_bytes(spark: SparkSession) -> int:
    """How much of a file one task reads."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _with_file_order(df: DataFrame) -> DataFrame:
    """Add ``line_no``: rows numbered upwards by file name, then by place in the file.

    A multi-line file is read by one task, so the row numbers that Spark gives
    within a task rise along each file. The name list is the scan's own file listing. It is
    broadcast, as a join by shuffle would gather the rows of each file in one task.
    """
    names = [(name, i) for i, name in enumerate(sorted(df.inputFiles()))]
    files = df.sparkSession.createDataFrame(names, "_file string, _nth long")
    rows = df.withColumns({"_file": F.input_file_name(), "_row": F.monotonically_increasing_id()})
    in_task = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.join(F.broadcast(files), "_file")
            .withColumn("line_no", F.shiftleft("_nth", 33).bitwiseOR(in_task))
            .drop("_file", "_nth", "_row"))


def _without_long_rows(df: DataFrame, header: list[str], odd: str) -> DataFrame:
    """Fail on a row with more fields than the header; shorter rows stay, filled up with nulls.

    Spark puts the text of either kind into ``odd``. A field put after the end of
    such a row falls within the header's columns only if the row is short. The
    error also names a field, as Spark can't read the odd texts alone.
    """
    probe = F.from_csv(F.concat(odd, F.lit(f",{_END}")), ", ".join(f"c{i} string" for i in range(len(header))),
                       {"escape": '"'})
    fields = F.array(*[F.coalesce(probe[f"c{i}"], F.lit("")) for i in range(len(header))])
    message = F.concat(F.lit("row with more fields than the header: "), odd,
                       F.lit(f" ({header[0]} "), F.coalesce(F.col(quoted(header[0])), F.lit("missing")), F.lit(")"))
    return df.where(F.assert_true(F.col(odd).isNull() | F.array_contains(fields, _END), message).isNull()).drop(odd)


def read_extract_csv(spark: SparkSession, path: str, schema: StructType = ORDER_EXTRACT_SCHEMA,
                     tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """A headered CSV extract as a typed table with missing-value tokens as null.

    ``path`` is a file or a folder of files with one header. The header must
    name the schema's columns; columns that it names beside them stay, as text.
    Without ``line_no`` rows are numbered in file order, and without ``loaded_at``
    there is no landing time. A row with fewer fields than the header is filled up with nulls; one
    with more fails the read. Quoted fields may hold commas, quotes, tabs and
    line breaks (``multiLine``), and outer whitespace is kept. Spark reads a multi-line CSV
    file in one task, so files above ``spark.sql.files.maxPartitionBytes`` are read in pieces instead.
    """
    largest = _check_files(spark, path)
    reader = spark.read.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False)
    header = reader.csv(path).columns
    absent = [c for c in schema.fieldNames() if c not in (*header, "line_no", "loaded_at")]
    if absent:
        raise ValueError(f"{path} lacks column(s) {', '.join(absent)}; its header reads {', '.join(header)}")
    odd = "_odd" + "_" * max(map(len, header))
    text = StructType([StructField(c, StringType()) for c in [*header, odd]])
    numbered = "line_no" in schema.fieldNames() and "line_no" not in header
    if largest > _piece_bytes(spark):
        rows = read_in_pieces(spark, path, text, odd, "line_no" if numbered else None)
    else:
        rows = reader.schema(text).options(enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord=odd).csv(path)
        rows = _with_file_order(rows) if numbered else rows
    df = _without_long_rows(rows, header, odd)
    if "loaded_at" in schema.fieldNames() and "loaded_at" not in header:
        df = df.withColumn("loaded_at", F.lit(None).cast("timestamp"))
    extra = [c for c in header if c not in schema.fieldNames()]
    return with_missing_as_null(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                                          *map(quoted, extra)), tokens)
