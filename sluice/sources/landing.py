"""The landing area: Parquet batch folders ``<base>/<batch_id>/*.parquet``.

A landing area answers two questions for the ingestion jobs:

* ``files()``: the listing of its files (``batch_id``, ``file_name``,
  ``file_path``, ``size_bytes``, ``modified_at``);
* ``records(batch_ids)``: the rows of the named folders only, tagged with
  ``batch_id`` and ``file_name``.

``ParquetLandingArea`` reads real folders. ``TableLandingArea`` wraps data
that is already tabulated (a records table with ``batch_id``/``file_name``
columns and a listing table), which is how landing data is usually exposed
once it has been catalogued.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.records import REQUIRED_COLUMNS
from sluice.sources import files as fsutil
from sluice.sources.schemas import SCHEMAS

FILES_COLUMNS = ("file_path", "batch_id", "file_name", "size_bytes", "modified_at")


def is_data_file(file_name: F.Column) -> F.Column:
    """A Parquet data file: ends in ``.parquet`` and is neither hidden (``.``)
    nor a marker (``_``). ``_SUCCESS`` markers and ``.crc`` side files are not."""
    return (
        file_name.endswith(".parquet")
        & ~file_name.startswith("_")
        & ~file_name.startswith(".")
    )


class LandingArea(Protocol):
    def files(self) -> DataFrame: ...

    def records(self, batch_ids: Iterable[str]) -> DataFrame: ...


@dataclass
class TableLandingArea:
    """Landing data already in tables: rows tagged with ``batch_id`` and a file listing."""

    records_table: DataFrame
    files_table: DataFrame

    def files(self) -> DataFrame:
        return self.files_table.select(*FILES_COLUMNS)

    def records(self, batch_ids: Iterable[str]) -> DataFrame:
        ids = sorted(set(batch_ids))
        # An IN list on batch_id is pushed into the Parquet scan.
        return self.records_table.where(F.col("batch_id").isin(ids))


@dataclass
class FeedLandingArea:
    """A feed that lies in one table: all of its rows are one batch, ``name``."""

    table: DataFrame
    name: str

    def files(self) -> DataFrame:
        row = [(self.name, self.name, None, None, None)]
        return self.table.sparkSession.createDataFrame(row, SCHEMAS["landing_files"]).select(*FILES_COLUMNS)

    def records(self, batch_ids: Iterable[str]) -> DataFrame:
        return self.table.withColumns({"batch_id": F.lit(self.name), "file_name": F.lit(None).cast("string")})


def _decoded(file_path: F.Column) -> F.Column:
    """A file path as Spark reports it (URL-encoded) turned back into text;
    a literal ``+`` is protected from form decoding."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def _relative(file_path: F.Column, base: str) -> F.Column:
    """The part of a file path below ``base`` (a qualified, decoded path)."""
    return F.substring(_decoded(file_path), len(base) + 2, 1 << 20)


def _folder_of(file_path: F.Column, base: str) -> F.Column:
    """First-level folder under ``base``, without a ``batch_id=`` prefix."""
    folder = F.substring_index(_relative(file_path, base), "/", 1)
    return F.regexp_replace(folder, "^batch_id=", "")


def _file_of(file_path: F.Column) -> F.Column:
    return F.substring_index(_decoded(file_path), "/", -1)


@dataclass
class ParquetLandingArea:
    """Real batch folders below ``base_path``.

    The listing comes from Spark's ``binaryFile`` source with only metadata
    columns selected, so no file content is read. Hidden files and markers
    are skipped by Spark's file index; a folder without any data file is
    listed once, with a null file. Rows of the chosen folders are read
    with ``mergeSchema`` so folders whose files carry different payload
    columns still read as one table. Absent columns are null, but for the key
    and the version, which validation requires; further columns are kept.
    """

    spark: SparkSession
    base_path: str

    def files(self) -> DataFrame:
        if not fsutil.exists(self.spark, self.base_path):
            raise ValueError(f"landing path does not exist: {self.base_path}")
        base = fsutil.qualified(self.spark, self.base_path)
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(self.base_path)
            .select("path", "length", "modificationTime")
        )
        data_files = listing.select(
            F.concat(F.lit("landing/"), _relative(F.col("path"), base)).alias("file_path"),
            _folder_of(F.col("path"), base).alias("batch_id"),
            _file_of(F.col("path")).alias("file_name"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
        names = [
            (name.removeprefix("batch_id="),)
            for name in fsutil.list_subdirs(self.spark, self.base_path)
            if not name.startswith(("_", "."))
        ]
        folders = self.spark.createDataFrame(names, "batch_id string")
        without_data = folders.join(data_files, "batch_id", "left_anti")
        return data_files.unionByName(without_data, allowMissingColumns=True)

    def folder_paths(self, batch_ids: Iterable[str]) -> list[str]:
        base = self.base_path.rstrip("/")
        present = set(fsutil.list_subdirs(self.spark, base))
        out = []
        for b in sorted(set(batch_ids)):
            for name in (b, f"batch_id={b}"):
                if name in present:
                    out.append(f"{base}/{name}")
        return out

    def records(self, batch_ids: Iterable[str]) -> DataFrame:
        paths = self.folder_paths(batch_ids)
        if not paths:
            raise ValueError("none of the requested landing folders exists")
        declared = StructType.fromDDL(SCHEMAS["shipment_records"])
        reader = self.spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
        try:
            df = reader.parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.createDataFrame([], declared)  # no data file in any of the folders
        base = fsutil.qualified(self.spark, self.base_path)
        tagged = df.select(
            _folder_of(F.col("_metadata.file_path"), base).alias("batch_id"),
            _file_of(F.col("_metadata.file_path")).alias("file_name"),
            *[F.col(c) for c in df.columns if c not in ("batch_id", "file_name")],
        )
        absent = [f for f in declared if f.name not in (*tagged.columns, *REQUIRED_COLUMNS)]
        return tagged.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in absent])


def read_landing_folders(
    spark: SparkSession, base_path: str, batch_ids: Iterable[str] | None = None
) -> DataFrame:
    """Rows of the given folders (all folders by default), tagged with their folder."""
    area = ParquetLandingArea(spark, base_path)
    ids = list(batch_ids) if batch_ids is not None else fsutil.list_subdirs(spark, base_path)
    ids = [i.removeprefix("batch_id=") for i in ids]
    return area.records(ids)


def check_landing_path(spark: SparkSession, base_path: str) -> DataFrame:
    """Per folder of a real landing area: data files, files without rows, rows
    and whether it has data.

    Raises ``ValueError`` when the path is missing, lists no Parquet data file,
    or every data file is empty. Row counts come from one scan of the data
    files that reads no column but the file name.
    """
    from sluice.operators.analysis import landing_input_check

    area = ParquetLandingArea(spark, base_path)
    files = area.files()
    ids = sorted(r.batch_id for r in files.select("batch_id").distinct().collect())
    if not ids:
        raise ValueError(f"the landing path lists no Parquet data file: {base_path}")
    rows = area.records(ids).select("batch_id", "file_name")
    return landing_input_check(files, rows)
