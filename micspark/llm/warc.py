"""Read and write WARC 1.1 files in the IIPC Zstandard format (``.warc.zst``).

A file starts with a skippable frame containing a compression dictionary. Each record is stored in its own frame,
which allows random access by offset and still compresses well, since the dictionary supplies the headers and
markup that records have in common. Tasks access the files through ``pyarrow.fs``.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    pmod,
    regexp_replace,
    sha2,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from micspark import filesystem
from micspark.llm.rows import NumberedTable, number_rows, encode_utf8
from micspark.operators.skew import join_skewed
from micspark.scratch import materialize

REVISIT_BYTES = 100
FILE_BYTES = 10**9
DICTIONARY_BYTES = 112_640
DICTIONARY_SAMPLE_RECORDS = 1000

# Magic number and header layout of the skippable frame that holds the dictionary.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SAMPLE_BYTES = 32 * 1024
_READ_BYTES = 16 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "page_id": "Page-ID",
}
_RECORDS_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(_HEADERS, pa.string())
    | {"payload": pa.binary()}
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    revisit_bytes: int = REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per page to new files in ``output_dir`` and return each file's ``path, records, bytes``.

    Payloads of at least ``revisit_bytes`` are deduplicated: the first occurrence is a response record and the rest,
    including duplicate rows, are revisit records. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and a null id omits the ``Page-ID`` header. Records are timestamped with ``date`` (default: now).

    The dictionary is trained on a hash sample of at most ``DICTIONARY_SAMPLE_RECORDS`` truncated records. If there
    are too few to train on, files are written without a dictionary, which the format allows. Files roll over once
    they reach ``file_bytes``. Each keeps the ``.open`` suffix until its task has been committed, so partial output
    from a lost executor is never read as part of the archive.
    """
    spark = pages.sparkSession
    run_id = uuid.uuid4().hex
    output_dir = filesystem.qualify_path(spark, output_dir)
    numbered_pages = number_rows(
        pages.select(id_column, url_column, html_column), id_column, html_column
    )
    responses = _build_response_records(
        numbered_pages, url_column, run_id, date or datetime.now(UTC)
    )
    digests = responses.select(
        "row", "payload_digest", F.length("payload").alias("payload_bytes")
    )
    digests = materialize(digests, "digests")
    dictionary = _train_dictionary(responses, digests.count(), level)
    records = responses.join(
        _find_duplicate_payloads(digests, revisit_bytes).hint("shuffle_hash"),
        "row",
        "left",
    )
    records = records.withColumn("refers_to", _record_id(run_id, "first_row")).drop(
        "row", "first_row"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(
            level, dict_data=zstd_dict, write_checksum=True
        )
        frames = (
            compressor.compress(_serialise_record(record))
            for batch in batches
            for record in batch.to_pylist()
        )
        for first_frame in frames:
            path = f"{output_dir}/{run_id[:8]}-{uuid.uuid4().hex}.warc.zst"
            fs, fs_path = filesystem.arrow_location(f"{path}.open")
            fs.create_dir(fs_path.rpartition("/")[0])
            with fs.open_output_stream(
                fs_path, compression=None, buffer_size=_BATCH_BYTES
            ) as file:
                file.write(_build_dictionary_frame(dictionary) + first_frame)
                for num_records in count(1):
                    if file.tell() >= file_bytes or not (frame := next(frames, None)):
                        break
                    file.write(frame)
                bytes_written = file.tell()
            yield pa.record_batch(
                [[path], [num_records], [bytes_written]], schema=_FILES_SCHEMA
            )

    schema = from_arrow_schema(_FILES_SCHEMA)
    committed_files = materialize(
        records.mapInArrow(write_partition, schema), "open_files"
    )
    return materialize(committed_files.mapInArrow(_publish, schema), "files")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc.zst`` files in ``input_dir`` as one row per record. Each file is streamed by a single task.

    Columns are the frame's ``path, offset, length``, the headers ``record_type, record_id, date, url,
    payload_digest, refers_to, page_id``, and the ``payload`` without HTTP headers, which is empty for a revisit.
    A missing directory returns an empty DataFrame. A corrupt file or a response with a SHA-256 mismatch fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = filesystem.arrow_location(path)
            with fs.open_input_stream(
                fs_path, compression=None, buffer_size=_BATCH_BYTES
            ) as file:
                for offset, length, record in _iter_frames(file):
                    buffer.append(
                        {
                            "path": path,
                            "offset": offset,
                            "length": length,
                            **_parse_record(record),
                        }
                    )
                    if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)

    if not filesystem.exists(spark, input_dir):
        return spark.createDataFrame(_RECORDS_SCHEMA.empty_table())
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(filesystem.escape_glob(input_dir))
    )
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _record_id(run_id: str, row_column: str) -> Column:
    """Build a name-based (version 3) UUID from the run id and row number, or null if the row number is null."""
    hex_digest = md5(concat(lit(run_id), col(row_column).cast("string")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )


def _build_response_records(
    pages: NumberedTable, url_column: str, run_id: str, date: datetime
) -> DataFrame:
    payload = encode_utf8("value")
    return pages.table.select(
        "row",
        _record_id(run_id, "row").alias("record_id"),
        lit(date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        col("original")[url_column].alias("url"),
        concat(lit("sha256:"), sha2(payload, 256)).alias("payload_digest"),
        col("id").cast("string").alias("page_id"),
        payload.alias("payload"),
    )


def _find_duplicate_payloads(digests: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return ``row, first_row`` for pages that duplicate an earlier payload of at least ``revisit_bytes``."""
    candidates = digests.where(col("payload_bytes") >= revisit_bytes)
    first_rows = candidates.groupBy("payload_digest").agg(
        F.min("row").alias("first_row"), F.count("*").alias("pages")
    )
    duplicates = join_skewed(
        candidates, first_rows.where(col("pages") > 1), ["payload_digest"]
    )
    return materialize(
        duplicates.where(col("row") != col("first_row")).select("row", "first_row"),
        "revisits",
    )


def _train_dictionary(responses: DataFrame, num_pages: int, level: int) -> bytes:
    sample_df = responses.where(
        pmod(xxhash64("row"), lit(num_pages // DICTIONARY_SAMPLE_RECORDS + 1)) == 0
    )
    sample_df = sample_df.withColumn(
        "payload", substring("payload", 1, _SAMPLE_BYTES)
    ).orderBy("row")
    records = [
        _serialise_record(record)
        for record in sample_df.limit(DICTIONARY_SAMPLE_RECORDS).toArrow().to_pylist()
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def _serialise_record(record: dict[str, Any]) -> bytes:
    is_revisit = record.get("refers_to") is not None
    payload = record["payload"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = record | {
        "record_type": "revisit" if is_revisit else "response",
        "url": quote(record["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "page_id": record["page_id"] and quote(record["page_id"]),
    }
    headers = {header: fields.get(column) for column, header in _HEADERS.items()} | {
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _parse_record(record: bytes) -> dict[str, Any]:
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    version, *lines = raw_headers.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(headers["content-length"]) :] != b"\r\n\r\n"
    ):
        raise ValueError("A frame does not hold exactly one WARC record")
    fields = {
        column: headers.get(header.lower()) for column, header in _HEADERS.items()
    }
    payload = body[:-4]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    algorithm, _, expected_digest = (fields["payload_digest"] or "").partition(":")
    can_verify = (
        fields["record_type"] == "response"
        and algorithm == "sha256"
        and len(expected_digest) == 64
    )
    if can_verify and hashlib.sha256(payload).hexdigest() != expected_digest.lower():
        raise ValueError(
            f"The payload of {fields['record_id']} does not match its digest"
        )
    return fields | {"payload": payload}


def _iter_frames(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    buffer = file.read(struct.calcsize(_SKIPPABLE_HEADER))
    if buffer[:4] == _DICTIONARY_MAGIC.to_bytes(4, "little"):
        dictionary = file.read(struct.unpack(_SKIPPABLE_HEADER, buffer)[1])
        buffer, offset = b"", len(buffer) + len(dictionary)
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = decompressor.decompress(dictionary)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
    while buffer := buffer or file.read(_READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        length = len(buffer)
        while not frame_decoder.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError("A WARC file ends inside a record")
            chunks.append(frame_decoder.decompress(buffer))
            length += len(buffer)
        buffer = frame_decoder.unused_data
        yield offset, length - len(buffer), b"".join(chunks)
        offset += length - len(buffer)


def _publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename ``.open`` files to their final paths. Idempotent: a retry skips files that were already renamed."""
    for batch in batches:
        for fs, fs_path in map(filesystem.arrow_location, batch["path"].to_pylist()):
            if not fs.get_file_info(fs_path).is_file:
                fs.move(f"{fs_path}.open", fs_path)
        yield batch
