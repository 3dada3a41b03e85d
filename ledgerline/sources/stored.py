"""Stored clean tables and reports, and serving reports as JSON records.

A stored table is a folder of versions. A write goes into a new version, which
becomes current when its success marker appears, so readers always find a whole
table, and what a stopped write leaves behind is never read nor in the way.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.text import quoted
from ledgerline.plans.reports import REPORTS

#: Marker that Spark writes last into a folder.
DONE_MARKER = "_SUCCESS"
VERSION = re.compile(r"v(\d{8})")
#: Versions that this process has written and not removed, oldest first, by table.
_written: dict[str, list[str]] = {}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds, sorted; nothing when it is absent."""
    p, fs = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def _input_marker(digest: str) -> str:
    """Name of the empty file that tells which input a version was made from; Spark skips such names."""
    return f"_input-{hashlib.sha256(digest.encode()).hexdigest()}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", made_from: str | None = None, **options) -> None:
    """Write ``df`` as the new current version of the table at ``path``.

    ``made_from`` identifies the input, for a later :func:`is_made_from`.

    A folder that holds anything but versions is someone else's and is refused.
    Of the versions written by this process, the last two are kept, so a reader
    of the one just replaced can finish. Older runs' versions are left alone.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    names = _names(spark, path)
    if not all(VERSION.fullmatch(n) for n in names):
        raise FileExistsError(f"refusing to write to {path}: it is not a table written by this library")
    version = f"{path}/v{int(names[-1][1:]) + 1 if names else 0:08d}"
    if fmt == "parquet":  # tables are written once and read a few times, so size counts more than speed
        options = {"compression": "zstd", **options}
    df.write.mode("error").format(fmt).options(**options).save(version)
    if made_from is not None:
        marker, fs = _fs_path(spark, f"{version}/{_input_marker(made_from)}")
        fs.createNewFile(marker)
    mine = _written.setdefault(path, [])
    mine.append(version)
    while len(mine) > 2:
        old, fs = _fs_path(spark, mine.pop(0))
        fs.delete(old, True)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest finished version of the table at ``path``, if there is one."""
    path = path.rstrip("/")
    for name in reversed(_names(spark, path)):
        if VERSION.fullmatch(name):
            marker, fs = _fs_path(spark, f"{path}/{name}/{DONE_MARKER}")
            if fs.exists(marker):
                return f"{path}/{name}"
    return None


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` has a finished version."""
    return current_version(spark, path) is not None


def is_made_from(spark: SparkSession, path: str, digest: str) -> bool:
    """True when the current version of the table at ``path`` was made from the input of that digest."""
    version = current_version(spark, path)
    if version is None:
        return False
    marker, fs = _fs_path(spark, f"{version}/{_input_marker(digest)}")
    return fs.exists(marker)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return spark.read.format(fmt).options(**options).load(version)


def read_batches(spark: SparkSession, root: str, table: str = "") -> DataFrame:
    """The rows of every batch's table ``<root>/<batch>/<table>`` together."""
    found = [current_version(spark, f"{root}/{batch}/{table}") for batch in _names(spark, root)]
    if not any(found):
        raise FileNotFoundError(f"no stored batches at {root}")
    return spark.read.parquet(*filter(None, found))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Store a clean table as headered CSV: ISO dates, nulls as empty fields, text unpadded.

    For hand-off to tools that read CSV; stages inside ledgerline use Parquet,
    which keeps types.
    """
    write_table(df, path, "csv", header=True, dateFormat="yyyy-MM-dd",
                timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"')


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table stored by :func:`write_csv_table`, restoring each column's type.

    Columns are read as text and cast with ``try_cast``, so a junk value
    becomes null instead of failing the read; an empty text field is null.
    Line breaks within fields are kept.
    """
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no stored table at {path}")
    text = spark.read.options(header=True, multiLine=True, escape='"', lineSep="\n").csv(version)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"stored table at {path} lacks column(s): {', '.join(missing)}")
    return text.select(*[F.col(quoted(f.name)).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_reports(reports: dict[str, DataFrame], out_dir: str, csv: bool = False) -> dict[str, DataFrame]:
    """Store each report (with its ``position`` column) as ``<out_dir>/<name>``; return them as stored.

    Reports are small, so each is coalesced to one file, Parquet or headered CSV.
    """
    found = {}
    for name in REPORTS:
        path, report = f"{out_dir.rstrip('/')}/{name}", reports[name].coalesce(1)
        if csv:
            write_csv_table(report, path)
            found[name] = read_csv_table(report.sparkSession, path, report.schema)
        else:
            write_table(report, path)
            found[name] = read_report(report.sparkSession, out_dir, name)
    return found


def read_report(spark: SparkSession, out_dir: str, name: str, csv: bool = False) -> DataFrame:
    """A stored report; an unknown or absent report is an error. CSV reports are read as text."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; expected one of {', '.join(REPORTS)}")
    path = f"{out_dir.rstrip('/')}/{name}"
    if not is_complete(spark, path):
        raise FileNotFoundError(f"report {name} is not stored at {path}")
    return read_table(spark, path, "csv", header=True, escape='"') if csv else read_table(spark, path)


def report_json_records(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One JSON object per stored report row, keyed by the report's columns, nulls kept."""
    report = read_report(spark, out_dir, name)
    cols = [c for c in report.columns if c != "position"]
    record = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return report.select("position", record.alias("record")).orderBy("position")
