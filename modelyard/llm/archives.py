"""Write pages as web archives (WARC 1.1), read archives, and index their captures.

The index is built with an external merge sort. Each reader task sorts its captures into a run. The
runs are range-partitioned by key, and each task merges its partition of all runs with a loser tree
(Knuth, The Art of Computer Programming, 5.4.1). Payloads are excluded from the sort.
"""

import base64
import hashlib
import itertools
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from modelyard.llm.texts import lengths_to_offsets, spread
from modelyard.operators.joins import join_lookup
from modelyard.storage import ensure_checkpoint_dir, new_run_path

LINE_END = "\r\n"
# Terminates the WARC header, the HTTP header and the record itself.
BLANK_LINE = b"\r\n\r\n"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 20_000,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row, gzipped, to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response, and the others as revisits that refer to it. ``captured_at`` is an
    optional timestamp column name; missing dates default to the Unix epoch.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort first.
    Ties on id are broken by record id, and duplicate rows produce duplicate records. Payloads may
    contain any text of any length. Other columns are ignored.
    """
    url = F.coalesce("url", F.lit(UNKNOWN_URL))
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    date = F.lit(UNKNOWN_DATE)
    if captured_at:
        seconds = F.make_dt_interval(
            secs=F.unix_seconds(F.col(captured_at).cast("timestamp"))
        )
        utc_timestamp = (F.to_timestamp_ntz(F.lit("1970-01-01")) + seconds).cast(
            "string"
        )
        date = F.coalesce(
            F.concat(F.translate(utc_timestamp, " ", "T"), F.lit("Z")), date
        )

    record_hash = F.md5(F.concat_ws(" ", "page_id", "url", "date", "content_key"))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    captures_df = (
        pages_df.select(
            "page_id",
            url.alias("url"),
            date.alias("date"),
            F.coalesce("html", F.lit("")).alias("payload"),
        )
        # Deduplicate on SHA-256 because the WARC digest, SHA-1, is vulnerable to collision attacks.
        .withColumn("content_key", F.sha2("payload", 256)).withColumn(
            "record_id", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))
        )
    )
    originals_df = (
        captures_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(
            F.max(F.struct("page_id", "record_id", "url", "date")).alias("original"),
            F.count("*").alias("captures"),
        )
        .where(F.col("captures") > 1)
        .drop("captures")
    )

    is_revisit = F.col("original.record_id") != F.col("record_id")
    original = F.when(is_revisit, F.col("original"))
    block = F.concat_ws(
        LINE_END,
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length("payload")),
        F.lit(""),
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, profile),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": original["page_id"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block"),
    }
    # Header fields with null values are omitted.
    header_lines = [
        F.concat(F.lit(f"{field}: "), value) for field, value in fields.items()
    ]
    (
        join_lookup(captures_df, originals_df, ["content_key"])
        .withColumn("block", block)
        .select(
            F.concat_ws(LINE_END, F.lit("WARC/1.1"), *header_lines, F.lit(""), "block")
        )
        .write.option("maxRecordsPerFile", records_per_file)
        .option("zlib.compress.level", "BEST_SPEED")
        .text(path, compression="gzip", lineSep=BLANK_LINE.decode())
    )


def parse_records(
    file: str, chunks: Iterable[bytes]
) -> Iterator[tuple[int, dict, bytes]]:
    """Yield each record's offset, header fields and content block from a file split on blank lines.

    A block may contain blank lines or an entire archive, so only Content-Length determines its end.
    """
    buffer, offset, fields = bytearray(), 0, None
    for chunk in chunks:
        buffer += chunk + BLANK_LINE
        while True:
            if fields is None:
                padding = re.match(rb"[\r\n]*", buffer).end()
                del buffer[:padding]
                offset += padding
                if not buffer:
                    break
                block_start = buffer.index(BLANK_LINE) + len(BLANK_LINE)
                version, *lines = (
                    buffer[:block_start].decode(errors="replace").split(LINE_END)
                )
                field_parts = (line.partition(":") for line in lines if line)
                fields = {
                    name.lower(): value.strip(" \t") for name, _, value in field_parts
                }
                if not version.startswith("WARC/") or "content-length" not in fields:
                    raise ValueError(f"No record starts at byte {offset} of {file}.")
                block_end = block_start + int(fields["content-length"])
            if len(buffer) < block_end + len(BLANK_LINE):
                break
            yield offset, fields, bytes(buffer[block_start:block_end])
            del buffer[:block_end]
            offset, fields = offset + block_end, None
    if fields is not None:
        raise ValueError(f"The record at byte {offset} of {file} is cut short.")


def extract_payload_info(
    fields: dict[str, str], block: bytes
) -> tuple[bytes | None, int | None, str]:
    """Return a capture's payload, size and SHA-1 digest.

    Revisits have no payload, so their size and digest are read from the headers.
    """
    http_headers, _, payload = block.partition(BLANK_LINE)
    if fields["warc-type"] == "response":
        return payload, len(payload), hashlib.sha1(payload).hexdigest()
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    size_match = re.search(rb"(?im)^content-length: *(\d+)", http_headers)
    hex_digest = (
        base64.b32decode(digest).hex()
        if re.fullmatch("[A-Z2-7]{32}", digest)
        else digest
    )
    return None, size_match and int(size_match[1]), hex_digest


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a directory of gzipped archives, streaming each file.

    Returns ``file``, the uncompressed byte ``offset``, ``record_id``, ``record_type``, ``url``,
    ``captured_at``, ``page_id``, ``refers_to`` (a revisit's original page), and ``payload_bytes``
    and ``payload_digest`` for the full payload. Only responses have a ``payload``. Other record
    types are skipped, a corrupt file raises an error, and an empty directory produces no rows.
    """

    def iter_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
        )
        for file, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
            for offset, fields, block in parse_records(
                file, (chunk for _, chunk in file_rows)
            ):
                if fields.get("warc-type") in ("response", "revisit"):
                    payload, size, digest = extract_payload_info(fields, block)
                    yield file, offset, fields, (
                        payload if with_payloads else None
                    ), size, digest

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in itertools.batched(iter_captures(batches), 256):
            yield pa.record_batch(list(zip(*records)), schema=RECORD_SCHEMA)

    fields = F.col("fields")
    # Gzip files are not splittable, so a single task reads all chunks of a file in order.
    return (
        spark.read.text(path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.gz")
        .select("_metadata.file_path", F.col("value").cast("binary"))
        .mapInArrow(parse_batches, from_arrow_schema(RECORD_SCHEMA))
        .select(
            "file",
            "offset",
            fields["warc-record-id"].alias("record_id"),
            fields["warc-type"].alias("record_type"),
            fields["warc-target-uri"].alias("url"),
            F.try_to_timestamp(fields["warc-date"]).alias("captured_at"),
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
            "payload_bytes",
            "payload_digest",
            *(["payload"] if with_payloads else []),
        )
    )


def merge_sorted_runs(keys: list[bytes], bounds: list[int]) -> list[int]:
    """Return the indices that sort the UTF-8 ``keys``, given sorted runs delimited by ``bounds``.

    Performs a k-way merge with a loser tree, where each internal node stores the run that lost its
    comparison. After the winner is emitted, the next key in its run only needs to be compared with
    the losers on the path from its leaf to the root.
    """
    num_runs, sentinel = len(bounds) - 1, b"\xff"
    cursors = bounds[:-1]
    heads = [
        keys[start] if start < end else sentinel
        for start, end in itertools.pairwise(bounds)
    ]
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        child_winners = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = sorted(child_winners, key=heads.__getitem__)

    order, winner = [], winners[1]
    for _ in keys:
        order.append(cursors[winner])
        cursors[winner] += 1
        heads[winner] = (
            keys[cursors[winner]] if cursors[winner] < bounds[winner + 1] else sentinel
        )
        node = (num_runs + winner) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
    return order


def index_captures(
    captures_df: DataFrame, captures_per_task: int = 100_000
) -> DataFrame:
    """Sort the output of ``read_archives`` by ``url_key`` and time, and number each URL's captures.

    The key is the lowercased URL without scheme, ``www.`` or fragment, with the host labels
    reversed so a site's pages sort together. ``shard`` and ``position`` define the global order,
    and ``capture_no`` starts at 1. Ties are broken by record id, file and offset; null URLs and
    times sort first. Shards are range-partitioned on the full sort key, so even one URL's captures
    can span many shards.
    """
    spark = captures_df.sparkSession
    ensure_checkpoint_dir(spark)
    url = F.lower(F.coalesce("url", F.lit("")))
    url_pattern = (
        r"^(?:[a-z]+://)?(?:www\.)?([^/?#:]*)(?::(?:80|443)\b)?(:[^/?#]*)?/?([^#]*)"
    )
    host, port, path_and_query = (
        F.regexp_extract(url, url_pattern, group) for group in (1, 2, 3)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    # Flip the sign bit so hex-encoded timestamps sort correctly as strings.
    time = F.unix_micros("captured_at").bitwiseXOR(F.lit(-(2**63)))
    time, offset = (
        F.lpad(F.hex(F.zeroifnull(value)), 16, "0") for value in (time, "offset")
    )
    sort_key = F.concat_ws("\0", "url_key", time, "record_id", F.md5("file"), offset)
    sorted_runs_df = (
        captures_df.drop("payload", "shard", "position", "capture_no")
        .withColumn(
            "url_key", F.concat(reversed_host, port, F.lit(")/"), path_and_query)
        )
        .select(sort_key.cast("binary").alias("key"), F.struct("*").alias("capture"))
        .sortWithinPartitions("key")
        .withColumns(
            {"run": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
        .checkpoint()
    )

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        # Restore the order of the runs, since the shuffle does not preserve row order.
        rows = pa.concat_batches(batches).sort_by("place")
        _, run_lengths = np.unique(rows["run"].to_numpy(), return_counts=True)
        order = merge_sorted_runs(
            rows["key"].tolist(), lengths_to_offsets(run_lengths).tolist()
        )
        merged = rows["capture"].take(order)
        url_idx = merged.field("url_key").dictionary_encode().indices.to_numpy()
        yield pa.record_batch(
            {
                "capture": merged,
                "shard": np.full(
                    len(merged), TaskContext.get().partitionId(), np.int32
                ),
                "position": np.arange(len(merged)),
                "in_shard": spread(np.bincount(url_idx))[1] + 1,
                "at_edge": (url_idx == 0) | (url_idx == url_idx[-1]),
            }
        )

    num_rows = sorted_runs_df.count()
    num_shards = max(
        math.ceil(num_rows / captures_per_task), spark.sparkContext.defaultParallelism
    )
    index_fields = StructType.fromDDL(
        "shard int, position bigint, in_shard bigint, at_edge boolean"
    )
    merged_df = (
        sorted_runs_df.repartitionByRange(num_shards, "key")
        .mapInArrow(
            merge_shard, StructType([sorted_runs_df.schema["capture"], *index_fields])
        )
        .withColumn("url_key", F.col("capture.url_key"))
        .checkpoint()
    )

    # Only a shard's first and last URLs can span multiple shards.
    by_url = Window.partitionBy("url_key").orderBy("shard")
    shard_offsets_df = (
        merged_df.where(F.col("at_edge"))
        .groupBy("url_key", "shard")
        .count()
        .withColumn("earlier", F.sum("count").over(by_url) - F.col("count"))
    )
    return join_lookup(merged_df, shard_offsets_df, ["url_key", "shard"]).select(
        "capture.*",
        "shard",
        "position",
        (F.zeroifnull("earlier") + F.col("in_shard")).alias("capture_no"),
    )


def page_archive_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all crawled pages to WARC archives, then read them back to build the index.

    Creates the ``archives`` and ``index`` directories.
    """
    output_dir = output_dir or new_run_path(spark, "page_archive_index")
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_archives(pages_df, f"{output_dir}/archives")

    captures_df = read_archives(spark, f"{output_dir}/archives", with_payloads=False)
    index_captures(captures_df).write.parquet(f"{output_dir}/index")
    return spark.read.parquet(f"{output_dir}/index").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
    )
