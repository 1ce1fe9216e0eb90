"""Web archives: write pages, normalise monolithic gzip files, read records by offset.

Many tools compress a whole WARC file as one gzip stream, which can only be
read from its start. The normaliser inflates such a stream once, writes every
record as a gzip member of its own, and keeps an index of their offsets, so
that any record can then be read alone.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import work_dir

#: Equal payloads shorter than this are stored each time; a revisit record would be no smaller.
MIN_SHARED_BYTES = 100
READ_BYTES = 1 << 20
END_OF_RECORD = "\r\n\r\n"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string"
PAGE_ID_PREFIX = "urn:page:"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a URI and the path in it; Spark writes local paths as ``file:/x``."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add payload size and digest, and the page whose equal payload is stored.

    ``refers_to`` is set on every page but the one with the smallest id among
    pages of one payload, where that has at least 100 bytes. Null pages are empty.
    """
    payload = pages.withColumn("html", F.coalesce(F.col("html").cast("string"), F.lit("")))
    payload = payload.withColumn("payload_bytes", F.octet_length("html").cast("bigint"))
    payload = payload.withColumn("payload_digest", F.sha2("html", 256))
    first = (
        payload.where(F.col("payload_bytes") >= MIN_SHARED_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "first_id")
    )
    return (
        payload.join(first, "payload_digest", "left")
        .withColumn("refers_to", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")))
        .drop("first_id")
    )


def _record_text() -> Column:
    """A page as the text of one WARC record, without the blank lines that end it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    address = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]+", "%20"), F.lit("about:blank"))
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE_ID_PREFIX}"), page_id, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            F.lit(f"WARC-Refers-To: <{PAGE_ID_PREFIX}"), F.col("refers_to").cast("string"), F.lit(">"),
        )),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(headers, F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id, url, html`` rows as WARC files, each one gzip stream.

    A page is a ``response`` record, or a ``revisit`` record where an equal
    payload is stored with a smaller page id. Other columns are left out.
    """
    records = with_revisits(pages.select("page_id", "url", "html")).select(_record_text().alias("value"))
    records.write.option("compression", "gzip").option("lineSep", END_OF_RECORD).text(folder)


def inflate(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Inflate gzip data of one member or many, a piece at a time."""
    stream = zlib.decompressobj(31)
    for chunk in chunks:
        while chunk:
            piece = stream.decompress(chunk, READ_BYTES)
            if piece:
                yield piece
            if stream.eof:
                chunk, stream = stream.unused_data, zlib.decompressobj(31)
            else:
                chunk = stream.unconsumed_tail


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and full bytes of each record of an inflated WARC stream."""
    data = bytearray()
    blank = END_OF_RECORD.encode()

    def fill(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            data.extend(piece)
        return True

    while fill(lambda: len(data) > 0):
        if not fill(lambda: blank in data):
            raise ValueError("a WARC record is cut off in its headers")
        head = data.index(blank) + len(blank)
        headers = parse_headers(bytes(data[:head]))
        size = head + int(headers["content-length"]) + len(blank)
        if not fill(lambda size=size: len(data) >= size):
            raise ValueError(f"WARC record {headers.get('warc-record-id')} is cut off")
        yield headers, bytes(data[:size])
        del data[:size]


def parse_headers(head: bytes) -> dict[str, str]:
    """Named fields below a WARC or HTTP start line, with lower-case names."""
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzip WARC files of a folder with one member for each record.

    Returns the offset index and writes it below the target folder too. Every
    attempt of a task writes files of its own, and the index names only those
    of attempts that ended well.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["archive", "offset", "length", "record_id", "record_type"]
        store, folder = _open(target)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name = f"{path.rsplit('/', 1)[-1].split('.')[0]}-{uuid.uuid4().hex}.warc.gz"
                rows, offset = [], 0
                from_store, from_path = _open(path)
                with (
                    from_store.open_input_stream(from_path, compression=None) as stream,
                    store.open_output_stream(f"{folder}/{name}", compression=None) as out,
                ):
                    for headers, record in split_records(inflate(iter(lambda s=stream: s.read(READ_BYTES), b""))):
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        rows.append((name, offset, len(member), headers.get("warc-record-id"), headers.get("warc-type")))
                        offset += len(member)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=names)

    store, folder = _open(target)
    store.create_dir(folder, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files.mapInArrow(rewrite, INDEX_SCHEMA).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read records by their offsets: type, ids, and size and digest of the payload.

    The digest of a response is worked out from its bytes and must equal the
    one in its headers. A revisit has no payload; its headers give both values.
    """
    schema = "record_id string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            rows, source, opened = [], None, None
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if archive != opened:
                    source, opened = store.open_input_file(f"{root}/{archive}"), archive
                record = zlib.decompress(source.read_at(length, offset), 31)
                head, _, rest = record.partition(b"\r\n\r\n")
                headers = parse_headers(head)
                block = rest[: int(headers["content-length"])]
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = headers["warc-payload-digest"].removeprefix("sha256:")
                if headers["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload in {archive} at {offset}")
                size = len(payload) if headers["warc-type"] == "response" else int(parse_headers(http)["content-length"])
                rows.append((headers["warc-record-id"], headers["warc-type"], headers.get("warc-refers-to"), size, digest))
            if rows:
                types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
                arrays = [pa.array(x, type=t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"])

    return index.mapInArrow(read, schema)


def _page_id(name: str) -> Column:
    """The page id in a record id such as ``<urn:page:7>``; null where there is none."""
    return F.expr(f"try_cast(regexp_extract({name}, '{PAGE_ID_PREFIX}(-?[0-9]+)>', 1) as bigint)").alias(
        "page_id" if name == "record_id" else name
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list what they hold when read back."""
    root = work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), f"{root}/streams")
    index = normalise_archives(spark, f"{root}/streams", f"{root}/records")
    records = read_records(index, f"{root}/records")
    return records.select(
        _page_id("record_id"), "payload_bytes", "payload_digest", "record_type", _page_id("refers_to")
    )
