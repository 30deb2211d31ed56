"""Read and write pages as WARC 1.1 archives with one gzip member per record."""

import re
import uuid
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2

from tillcast.errors import TillcastError
from tillcast.llm.archive_files import make_member_reader, new_file
from tillcast.llm.frames import (
    repartition_for_compute,
    batch_rows,
    map_stream,
    iter_rows,
    store,
)
from tillcast.operators.skew import skew_join
from tillcast.sources.storage import exists, qualify_path, write_table

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
READ_SLICE_BYTES = 1 << 20
LOCATION = ["file", "offset", "length"]
PAYLOAD_LOCATION = [f"payload_{name}" for name in LOCATION]
WRITTEN_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string,"
    " file string, offset long, length long"
)
CAPTURE_SCHEMA = f"{WRITTEN_RECORD_SCHEMA}, payload_file string, payload_offset long, payload_length long"
# Constants defined by the WARC and HTTP standards.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    fields = fields | {"Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        ("\r\n".join((VERSION, *lines)).encode(), BLANK_LINE, block, BLANK_LINE)
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and content block."""
    header, _, rest = record.partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name: value.strip(" ")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or rest[length:] != BLANK_LINE:
        raise ValueError("not a whole WARC record")
    return fields, rest[:length]


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row. Fail if the archive already exists.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest id gets a response
    record and the rest get revisit records. Files are written to `records/`. The returned
    `captures` table holds the location of each record and its payload; any file it does not
    reference was left by a failed task.

    Null html becomes an empty payload. A null or empty url becomes `urn:page:<id>`, and spaces and
    control characters in urls are percent-encoded. Revisits never refer to a null id, duplicate
    rows produce duplicate records, and other columns are ignored.
    """
    spark = pages.sparkSession
    if exists(spark, f"{archive_dir}/captures"):
        raise TillcastError(f"{archive_dir} already holds an archive")
    payloads = pages.selectExpr(
        "bigint(page_id)", "string(url)", "binary(coalesce(html, ''))"
    )
    payloads = payloads.toDF("page_id", "url", "payload").withColumn(
        "payload_digest", sha2("payload", 256)
    )
    digests = store(
        payloads.select("page_id", "payload_digest", F.length("payload").alias("size"))
    )
    originals = store(
        digests.filter(col("size") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    records = skew_join(
        payloads, originals, ["payload_digest"], unique="right", outline=digests
    )
    records = records.selectExpr(
        *payloads.columns, "nullif(original, page_id) AS refers_to"
    )
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    written = store(
        _write_warc_files(
            records,
            qualify_path(spark, f"{archive_dir}/records"),
            timestamp,
            file_bytes,
        )
    )

    join_keys = ["payload_digest", "refers_to"]
    responses = written.filter("record_type = 'response'")
    payload_locations = (
        responses.join(originals, "payload_digest", "semi")
        .select("payload_digest", "page_id", *LOCATION)
        .toDF(*join_keys, *PAYLOAD_LOCATION)
        .dropDuplicates(join_keys)
    )
    revisits = written.filter("record_type = 'revisit'")
    revisits = skew_join(revisits, payload_locations, join_keys, unique="right")
    response_captures = responses.select("*", *LOCATION)
    captures = revisits.select(*written.columns, *PAYLOAD_LOCATION).union(
        response_captures
    )
    return write_table(captures, f"{archive_dir}/captures", mode="error")


def read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records for `captures` with range reads, resolving revisits to their payloads.

    All output columns (`page_id`, `url`, `record_type`, `refers_to`, `payload`) are read from the
    WARC files. A corrupt record fails the job.
    """
    records_dir = qualify_path(captures.sparkSession, f"{archive_dir}/records")

    def fetch_records(locations):
        read_member = make_member_reader(records_dir)
        for location in locations:
            fields, block = parse_record(read_member(*location[:3]))
            if fields["WARC-Type"] == "revisit":
                _, block = parse_record(read_member(*location[3:]))
            page_id, original_id = (
                int(fields[name]) if name in fields else None
                for name in ("Page-ID", "Refers-To-Page-ID")
            )
            payload = block.partition(BLANK_LINE)[2]
            yield page_id, fields["WARC-Target-URI"], fields[
                "WARC-Type"
            ], original_id, payload

    def read_ranges(batches):
        return batch_rows(fetch_records(iter_rows(batches)))

    locations = captures.select(*LOCATION, *PAYLOAD_LOCATION)
    partitioned = repartition_for_compute(
        locations, "file", expr(f"offset div {READ_SLICE_BYTES}")
    )
    return map_stream(
        partitioned.sortWithinPartitions(LOCATION),
        read_ranges,
        "page_id long, url string, record_type string, refers_to long, payload binary",
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_page_record(
    date: str, page_id, url, payload: bytes, digest: str, original_id
) -> tuple[dict, bytes]:
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or f"urn:page:{page_id}"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original_id is None:
        return fields, HTTP_HEADER_TEMPLATE % len(payload) + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original_id, digest),
        "Refers-To-Page-ID": original_id,
    }
    return fields | revisit_fields, HTTP_HEADER_TEMPLATE % len(payload)


def _write_warc_files(
    records: DataFrame, records_dir: str, timestamp: datetime, file_bytes: int
) -> DataFrame:
    date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_rolling_files(pages):
        for first_page in pages:
            with new_file(records_dir, ".warc.gz") as append:
                warcinfo_fields = {
                    "WARC-Type": "warcinfo",
                    "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
                    "WARC-Date": date,
                    "Content-Type": "application/warc-fields",
                }
                append(format_record(warcinfo_fields, b"software: tillcast\r\n"))
                for page in chain([first_page], pages):
                    fields, block = _build_page_record(date, *page)
                    _, offset, _ = location = append(format_record(fields, block))
                    page_id, _, _, digest, original_id = page
                    url, record_type = fields["WARC-Target-URI"], fields["WARC-Type"]
                    yield page_id, url, record_type, original_id, digest, *location
                    if offset >= file_bytes:
                        break

    def write_records(batches):
        return batch_rows(write_rolling_files(iter_rows(batches)))

    return map_stream(records, write_records, WRITTEN_RECORD_SCHEMA)
