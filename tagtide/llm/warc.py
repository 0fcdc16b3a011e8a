"""Read and write web archives (WARC 1.1, ISO 28500), uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
)

from tagtide import files
from tagtide.llm.tasks import prepare_workers, slices, text_or_empty

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_HEADER_FIELD_PATTERN = re.compile(rb"([\w-]+):[ \t]*([^\r\n]*)\r\n")
_TRAILER = b"\r\n\r\n"
_BLANK_LINE = re.compile(_TRAILER)
_MAX_MARKER_BYTES = len("WARC/1.1\r\n")
_READ_BYTES = 2**13
_BUFFER_BYTES = 8 * 2**20
_RECORDS_PER_BATCH = 512

_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "intact": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, sha256 binary, intact boolean, "
    "headers map<string, string>, block binary"
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    records_per_file: int = 2_000,
    compression_level: int = 1,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as response records to ``.warc.gz`` files in a new directory.

    Null HTML is written as an empty body, a null URL as ``about:blank``, and line breaks in URLs are percent-encoded.
    Rows are not deduplicated, extra columns are ignored, and empty input produces an archive with no records.
    Files are committed by Spark's built-in writer, so task retries leave no partial files.
    """
    spark = pages.sparkSession
    prepare_workers(spark)

    # The text writer appends a separator to every row. A gzip member under 16 MiB ends in a zero byte, which doubles
    # as that separator. After a larger member, the zero byte is padding that gzip readers skip.
    def compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for records in batches:
            for row_slice in slices(records):
                members = (
                    zlib.compress(record, compression_level, _GZIP_WINDOW)
                    for record in records[row_slice].to_pylist()
                )
                yield pa.array(
                    [member.removesuffix(b"\0") for member in members], pa.binary()
                )

    gzip_member = arrow_udf(compress, "binary")(
        _build_response_record(captured_at).cast("binary")
    )
    writer = pages.select(gzip_member.cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression="none", lineSep="\0")
    for file_name in files.names_descending(spark, f"{path}/part-*.txt"):
        _, task_id, *_, file_number = file_name.removesuffix(".txt").split("-")
        files.rename(
            spark,
            f"{path}/{file_name}",
            f"{path}/crawl-{task_id}-{file_number}.warc.gz",
        )


def read_archive(spark: SparkSession, path: str, streamed: bool = False) -> DataFrame:
    """Load the ``file`` name and ``content`` of each archive in a directory. A task holds one file (2 GB at most).

    For files that exceed executor memory, ``streamed`` returns the URI in ``address`` instead of the content. Tasks
    then read a few megabytes at a time through Arrow's file systems, which must be able to open that URI.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    file_uri = regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("address")
    return files_df.select(
        substring_index("path", "/", -1).alias("file"),
        file_uri if streamed else "content",
    )


def read_records(archive: DataFrame, with_blocks: bool = True) -> DataFrame:
    """Parse files into records: on-disk ``offset``, ``length`` and ``sha256``, plus ``headers`` and ``block``.

    Header names are lowercased. Every byte belongs to exactly one row. A malformed byte range produces a row with
    ``intact`` set to false and no headers, and parsing resumes at the next record. Null and empty files produce no
    rows. Files are read from ``address`` only if ``archive`` has no ``content`` column.
    """
    source_column = "content" if "content" in archive.columns else "address"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, source in zip(
                batch["file"].to_pylist(), batch[source_column], strict=True
            ):
                with _open_content(source) as content:
                    overrides = (
                        {"file": file_name}
                        if with_blocks
                        else {"file": file_name, "block": None}
                    )
                    rows = (row | overrides for row in _split(content))
                    while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
                        yield pa.RecordBatch.from_pylist(
                            batch_rows, _RECORD_ARROW_SCHEMA
                        )

    prepare_workers(archive.sparkSession)
    return archive.select("file", source_column).mapInArrow(parse, _RECORD_SCHEMA)


def _build_response_record(captured_at: str) -> Column:
    def format_header(*fields: str) -> str:
        return "".join(f"{field}\r\n" for field in (*fields, ""))

    html = text_or_empty("html")
    http_header = format_header(
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
    )
    http_header = format_string(http_header, octet_length(html))
    url = replace(
        replace(make_valid_utf8("url"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
    )
    id_hash = md5(concat_ws(" ", "page_id", url, lit(captured_at)))
    warc_header = format_string(
        format_header(
            "WARC/1.1",
            "WARC-Type: response",
            "WARC-Record-ID: <urn:uuid:%s>",
            "WARC-Date: %s",
            "WARC-Target-URI: %s",
            "Content-Type: application/http; msgtype=response",
            "Content-Length: %d",
        ),
        regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        lit(captured_at),
        coalesce(url, lit("about:blank")),
        octet_length(http_header) + octet_length(html),
    )
    return concat(warc_header, http_header, html, lit(_TRAILER.decode()))


class _StreamedFile:
    """A file wrapper that supports bytes-style slicing and buffers only the range around the latest slice."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self._size = stream, stream.size()
        self._first, self._held = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> memoryview:
        start, end, _ = part.indices(self._size)
        if start < self._first or end > self._first + len(self._held):
            self._first, self._held = start, memoryview(
                self._stream.read_at(max(end - start, _BUFFER_BYTES), start)
            )
        return self._held[start - self._first : end - self._first]


_Content = memoryview | bytes | _StreamedFile


@contextmanager
def _open_content(stored: pa.Scalar) -> Iterator[_Content]:
    """Yield a sliceable view of a file, given either its raw bytes or its URI."""
    if not stored.is_valid:
        yield b""
    elif isinstance(stored, pa.StringScalar):
        file_system, path = FileSystem.from_uri(stored.as_py())
        with file_system.open_input_file(path) as stream:
            yield _StreamedFile(stream)
    else:
        yield memoryview(stored.as_buffer())


def _find_marker(pattern: re.Pattern, content: _Content, position: int) -> int:
    """Return the offset of the next match of ``pattern``, or the content length if there is none."""
    for start in range(position, len(content), _READ_BYTES):
        if match := pattern.search(
            content[start : start + _READ_BYTES + _MAX_MARKER_BYTES]
        ):
            return start + match.start()
    return len(content)


def _split(content: _Content) -> Iterator[dict]:
    def build_row(
        start: int, end: int, headers: dict | None = None, block: bytes | None = None
    ) -> dict:
        digest = sha256()
        for chunk_start in range(start, end, _READ_BYTES):
            digest.update(content[chunk_start : min(chunk_start + _READ_BYTES, end)])
        metadata = {"offset": start, "length": end - start, "sha256": digest.digest()}
        return metadata | {
            "intact": headers is not None,
            "headers": headers,
            "block": block,
        }

    previous_end = position = 0
    while (start := _find_marker(_RECORD_START, content, position)) < len(content):
        is_gzip = bytes(content[start : start + len(_GZIP_MAGIC)]) == _GZIP_MAGIC
        record = (_read_gzip_member if is_gzip else _read_uncompressed_record)(
            content, start
        )
        if record is None:
            position = start + 1
            continue
        if previous_end < start:
            yield build_row(previous_end, start)
        yield build_row(start, *record)
        previous_end = position = record[0]
    if previous_end < len(content):
        yield build_row(previous_end, len(content))


def _read_uncompressed_record(
    content: _Content, start: int
) -> tuple[int, dict, bytes] | None:
    """Return the end offset, headers and block of the record at ``start``, or None if malformed or truncated."""
    body_start = _find_marker(_BLANK_LINE, content, start) + len(_TRAILER)
    match = body_start <= len(content) and _HEADER_PATTERN.fullmatch(
        bytes(content[start:body_start])
    )
    if not match:
        return None
    headers = {
        name.decode().lower(): value.decode(errors="replace").rstrip()
        for name, value in _HEADER_FIELD_PATTERN.findall(match[1])
    }
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return None
    end = body_start + int(headers["content-length"])
    if bytes(content[end : end + len(_TRAILER)]) != _TRAILER:
        return None
    return end + len(_TRAILER), headers, bytes(content[body_start:end])


def _read_gzip_member(content: _Content, start: int) -> tuple[int, dict, bytes] | None:
    """Return the end offset, headers and block of a gzip member, or None if its record or checksum is invalid."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    chunks = []
    end = start
    try:
        while not decompressor.eof and end < len(content):
            chunks.append(decompressor.decompress(content[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(content))
    except zlib.error:
        return None
    decompressed = b"".join(chunks)
    record = _read_uncompressed_record(decompressed, 0) if decompressor.eof else None
    if record is None or record[0] != len(decompressed):
        return None
    end -= len(decompressor.unused_data)
    return (
        end + (bytes(content[end : end + 1]) == b"\0" and len(decompressed) >= 2**24),
        *record[1:],
    )
