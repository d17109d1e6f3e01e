import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from micspark.llm import queries
from micspark.llm.warc import read_warc, write_warc
from tests.llm.corpus import sort_rows, random_text, with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def expected_records(rows):
    """Yield the expected WARC record summary for each page. Rows must be sorted by page ID."""
    responses = {}
    for index, (page_id, _, html) in enumerate(rows):
        payload = (html or "").encode()
        first_index, first_id = responses.setdefault(payload, (index, page_id))
        type_and_ref = (
            ("revisit", first_id)
            if first_index != index and len(payload) >= 100
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def test_sample_pages_round_trip(spark, data_dir, sample_rows):
    expected = expected_records(sorted(sample_rows("pages", "page_id", "url", "html")))
    assert sorted(queries.archived_pages(spark, data_dir).collect()) == list(expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages, including a payload that mimics WARC record framing.
    framing_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 5
    rows = [
        (-1, "http://a.example/é x\r\nWARC-Type: revisit", framing_payload),
        (1, None, None),
        (2, "", ""),
        (3, "u", "x" * 99),
        (4, "u", "x" * 99),
        (5, "u", "é" * 50),
        (5, "u", "é" * 50),
        (6, "u", random_text("long", 300_000)),
        *((page_id, "u", framing_payload) for page_id in range(7, 60)),
        (None, "u", "é" * 50),
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual_df = queries.archived_pages(
        spark, str(tmp_path), f"{tmp_path}/my [new] 100% archive"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected_records(rows))


@pytest.mark.parametrize("rows", [[], [(1, "u", "<p>")]])
def test_handles_too_few_pages_to_train_zstd_dictionary(spark, tmp_path, rows):
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == list(
        expected_records(rows)
    )


def test_each_record_frame_decompresses_independently_with_leading_dictionary(
    spark, data_dir, sample_rows, tmp_path
):
    pages_df = queries.read_table(spark, data_dir, "pages")
    files = write_warc(
        pages_df, str(tmp_path), datetime(2020, 1, 2, tzinfo=UTC), file_bytes=100_000
    ).collect()
    html_by_id = dict(sample_rows("pages", "page_id", "html"))
    assert len(files) == len(list(tmp_path.iterdir())) > 1 and sum(
        file.records for file in files
    ) == len(html_by_id)
    size_with_dict = size_without_dict = 0
    for record in read_warc(spark, str(tmp_path)).collect():
        data = (tmp_path / record.path.rpartition("/")[2]).read_bytes()
        magic, dict_size = struct.unpack("<II", data[:8])
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + dict_size])
        )
        frame = data[record.offset : record.offset + record.length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        )
        content = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
            record.payload + b"\r\n\r\n"
        )
        assert (record.date, record.payload.decode()) == (
            "2020-01-02T00:00:00Z",
            html_by_id[int(record.page_id)],
        )
        size_with_dict = size_with_dict + len(frame)
        size_without_dict = size_without_dict + len(zstandard.compress(content))
    assert size_with_dict < 0.8 * size_without_dict


def test_skips_in_progress_files_and_rejects_truncated_files(spark, tmp_path):
    write_warc(pages(spark, [(1, "u", random_text(1, 100))]), str(tmp_path))
    [file] = tmp_path.iterdir()
    (tmp_path / "lost.warc.zst.open").write_bytes(file.read_bytes())
    assert read_warc(spark, str(tmp_path)).count() == 1
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()
