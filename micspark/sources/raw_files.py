"""Read raw snapshot files. Each is one JSON array of test records, named ``<short name>_amr_<day>.json``.

A *files* DataFrame has the columns ``file_path, landed_at, file_text``. It can be read from a folder or a table,
in batch or streaming mode. A large file may be split across several rows, each holding a chunk of its records as
a JSON array. The file is malformed if any chunk is.
"""

import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    inline,
    inline_outer,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from micspark import filesystem, schemas
from micspark.functions.json_text import parse_object_array
from micspark.functions.strict_json import split_json_array
from micspark.operators.projection import with_column_evaluated_once
from micspark.schemas import TIMESTAMP, LONG, TEXT, struct
from micspark.scratch import materialize
from micspark.session import get_shuffle_partitions

CHUNK_CHARACTERS = 8 * 1024 * 1024

# By default a file stream ignores files over a week older than the newest, which could drop late-arriving copies.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

_FOLDER_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*_amr_*.json"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# length is null for folders.
_LISTING_SCHEMA = struct(file_path=TEXT, landed_at=TIMESTAMP, length=LONG)


class NoRawFiles(FileNotFoundError):
    """Raised when there are no snapshot files to load."""


def list_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_path, landed_at, length`` for all snapshot files under a folder, including empty and hidden ones.

    Subfolders are listed in parallel, and the listing is never collected to the driver.
    """
    if not filesystem.exists(spark, folder):
        raise NoRawFiles(f"There is no folder {folder}")
    root_df = (
        spark.range(0, 1, 1, 1)
        .select(lit(filesystem.qualify_path(spark, folder)).alias("file_path"))
        .to(_LISTING_SCHEMA)
    )
    children_df = root_df.mapInArrow(
        partial(_expand_folders, recursive=False), _LISTING_SCHEMA
    )
    children_df = children_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    files_df = children_df.mapInArrow(
        partial(_expand_folders, recursive=True), _LISTING_SCHEMA
    ).where(col("length").isNotNull())
    return materialize(filter_snapshot_files(files_df).drop("folder"), "listing")


def read_raw_folder(
    spark: SparkSession, folder: str, chunk_chars: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Read the files found by ``list_raw_folder`` into a files DataFrame.

    Each file is read incrementally by one task and split at record boundaries into rows of about ``chunk_chars``
    characters, so any file size or layout is supported.
    """
    arrow_schema = to_arrow_schema(schemas.RAW_FILES)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            for chunk in _iter_file_chunks(file["file_path"], chunk_chars):
                yield pa.RecordBatch.from_pylist(
                    [file | {"file_text": chunk}], arrow_schema
                )

    listing_df = list_raw_folder(spark, folder).repartition(
        get_shuffle_partitions(spark), "file_path"
    )
    return listing_df.mapInArrow(read_files, schemas.RAW_FILES)


def stream_raw_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream snapshot files (each under 2 GB) from a folder. See ``list_files_skipped_by_stream`` for exclusions."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**ANY_FILE_AGE)
    )
    return (
        reader.options(**_FOLDER_OPTIONS, maxFilesPerTrigger=files_per_batch)
        .load(folder)
        .select(
            regexp_replace("path", r"\A(\w+):///", "$1:/").alias("file_path"),
            col("modificationTime").alias("landed_at"),
            col("content").cast("string").alias("file_text"),
        )
    )


def list_files_skipped_by_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` of snapshots that Spark file streams skip: empty, or hidden by a leading _ or dot."""
    relative_path = substr(
        "file_path", lit(len(filesystem.qualify_path(spark, folder)) + 1)
    )
    is_skipped = (col("length") == 0) | relative_path.rlike("/[_.]")
    return list_raw_folder(spark, folder).where(is_skipped).select("file_path")


def filter_snapshot_files(files_df: DataFrame) -> DataFrame:
    """Keep files whose base name matches ``*_amr_*.json`` (case-sensitive) and add a ``folder`` column."""
    snapshots_df = files_df.where(col("file_path").rlike(r"_amr_[^/]*\.json\z"))
    return snapshots_df.withColumn(
        "folder", regexp_extract("file_path", r"(?s)\A(.*)/", 1)
    )


def with_parsed_objects(
    files_df: DataFrame, schema: StructType = schemas.JSON_RECORD
) -> DataFrame:
    """Replace ``file_text`` with parsed ``objects``, null unless the text is one complete JSON array of objects."""
    return with_column_evaluated_once(
        files_df, "objects", parse_object_array(col("file_text"), schema)
    ).drop("file_text")


def explode_file_records(
    files_df: DataFrame, schema: StructType = schemas.JSON_RECORD
) -> DataFrame:
    """Explode each well-formed file into one row per JSON object, keeping the file's other columns."""
    passthrough_cols = [name for name in files_df.columns if name != "file_text"]
    return files_df.select(
        *passthrough_cols, inline(parse_object_array(col("file_text"), schema))
    )


def parsed_files(
    files_df: DataFrame, schema: StructType = schemas.JSON_RECORD
) -> DataFrame:
    """Explode snapshot files like ``explode_file_records``, adding flags so audits need not parse them again.

    Each row has ``is_record`` and ``well_formed`` flags. Text with no records produces one placeholder row.
    """
    parsed_df = with_parsed_objects(filter_snapshot_files(files_df), schema)
    flags = {
        "well_formed": col("objects").isNotNull(),
        "is_record": get("objects", 0).isNotNull(),
    }
    return (
        parsed_df.withColumns(flags)
        .select("*", inline_outer("objects"))
        .drop("objects")
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder in a listing with its contents."""
    arrow_schema = to_arrow_schema(_LISTING_SCHEMA)
    for batch in batches:
        yield batch.filter(batch["length"].is_valid()).cast(arrow_schema)
        for folder in batch["file_path"].filter(batch["length"].is_null()).to_pylist():
            fs, fs_path = filesystem.arrow_location(folder)
            path_info, selector = fs.get_file_info(fs_path), pyarrow.fs.FileSelector(
                fs_path, recursive=recursive
            )
            entries = [
                {
                    "file_path": folder + info.path.removeprefix(fs_path),
                    "landed_at": info.mtime,
                    "length": info.size,
                }
                for info in (
                    [path_info] if path_info.is_file else fs.get_file_info(selector)
                )
            ]
            yield pa.RecordBatch.from_pylist(entries, arrow_schema)


def _iter_file_chunks(path: str, chunk_chars: int) -> Iterator[str]:
    """Yield a file as JSON array chunks. On invalid UTF-8, end with an empty chunk to mark the file as malformed."""
    fs, fs_path = filesystem.arrow_location(path)
    with io.TextIOWrapper(
        fs.open_input_stream(fs_path, compression=None), "utf-8", newline=""
    ) as file:
        try:
            yield from split_json_array(iter(partial(file.read, chunk_chars), ""))
        except UnicodeDecodeError:
            yield ""
