"""Declared schemas and readers for the input tables, and the table writers.

Inputs are read with declared schemas, never inferred, so a renamed or
retyped vendor column fails at the scan rather than deep inside a job.
Vendor CSV files are read by ``sources.vendor_files``.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger("marketpanel")

_D, _S, _F, _I, _L, _B, _TS = (
    T.DateType(),
    T.StringType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bars": _schema(
        ("date", _D), ("ticker", _S), ("open", _F), ("high", _F), ("low", _F),
        ("close", _F), ("adj_close", _F), ("volume", _F),
    ),
    "venue_bars": _schema(
        ("date", _D), ("ticker", _S), ("feed", _S), ("open", _F), ("high", _F), ("low", _F), ("close", _F),
    ),
    "index_levels": _schema(("date", _D), ("level", _F)),
    "macro_daily": _schema(
        ("date", _D), ("vix", _F), ("yield_spread", _F), ("sp500_return", _F),
        ("regime_gmm", _I), ("regime_label", _S),
    ),
    "sessions": _schema(
        ("session_date", _D), ("open_time", _S), ("close_time", _S), ("early_close", _B), ("year", _I),
    ),
    "company_profiles": _schema(
        ("symbol", _S), ("exchange", _S), ("shortname", _S), ("longname", _S), ("sector", _S),
        ("industry", _S), ("city", _S), ("state", _S), ("country", _S), ("currentprice", _F),
        ("marketcap", _F), ("ebitda", _F), ("revenuegrowth", _F), ("fulltimeemployees", _F),
        ("weight", _F), ("longbusinesssummary", _S), ("as_of", _TS),
    ),
    "constituents": _schema(
        ("symbol", _S), ("security", _S), ("gics_sector", _S), ("gics_sub_industry", _S),
        ("headquarters", _S), ("date_added", _D), ("cik", _L),
    ),
    "headlines": _schema(
        ("article_id", _L), ("title", _S), ("url", _S), ("publisher", _S), ("date", _S), ("stock", _S),
    ),
    "vendor_files": _schema(("file_id", _L), ("file_name", _S), ("received", _TS), ("content", _S)),
    "peer_profiles": _schema(
        ("ticker", _S), ("ret_mean", _F), ("ret_std", _F), ("sharpe", _F), ("hl_mean", _F), ("vol_norm_mean", _F),
        ("pma_mean", _F), ("sentiment", _F), ("up_rate", _F), ("log_cap", _F), ("growth", _F), ("weight", _F), ("sector", _S),
    ),
}

# Tables of which only some columns must be there; the others may be absent and are then NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "bars": ("date", "ticker", "close"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema.

    A required column that the files lack raises an error; the schema alone would fill it with NULL.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    missing = sorted(set(REQUIRED.get(name, SCHEMAS[name].names)) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``marketpanel.output.dir`` if set, else the SQL warehouse."""
    root = spark.conf.get("marketpanel.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "marketpanel")


def stable_path(path: str) -> str:
    """A path that does not depend on the working directory; addresses with a scheme stay as they are."""
    return path if "://" in path or path.startswith("file:") else os.path.abspath(path)


def output_path(spark: SparkSession, name: str, source: str) -> str:
    """Per-source output location, so runs over different inputs never share a table."""
    tag = hashlib.sha1(stable_path(source).encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), name, tag)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back from storage.

    Reading back cuts the lineage, so later steps scan the stored table.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).schema(df.schema)
    return reader.load(path)


def _versions(spark: SparkSession, path: str, complete: bool) -> list[int]:
    """Numbers of the versions under ``path``, in order; ``complete`` leaves out unfinished ones."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path
    pattern = fs_path(f"{path}/version=*" + ("/_SUCCESS" if complete else ""))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [f.getPath().getParent() if complete else f.getPath() for f in found]
    return sorted(int(folder.getName().split("=")[1]) for folder in folders)


def latest_number(spark: SparkSession, path: str) -> int:
    """The number of the newest complete version of the table at ``path``, 0 if there is none."""
    return max(_versions(spark, path, complete=True), default=0)


def all_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all complete versions under ``path``, for tables that grow by a version at a time."""
    done = _versions(spark, path, complete=True)
    return spark.read.parquet(*[f"{path}/version={n}" for n in done]) if done else None


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None if there is none."""
    number = latest_number(spark, path)
    return spark.read.parquet(f"{path}/version={number}") if number else None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``path`` and return it read back.

    Earlier versions stay as they are, so ``df`` may be computed from the table itself, readers are
    never disturbed, and a run that fails leaves the last complete version in force.  Of two writers
    at once, the later one fails.  Old versions can be deleted whenever nobody reads them.
    """
    spark = df.sparkSession
    number = max(_versions(spark, path, complete=False), default=0) + 1
    df.write.mode("error").parquet(f"{path}/version={number}")
    return spark.read.parquet(f"{path}/version={number}")
