"""Web archives (WARC files) and a two-level index of their captures.

Each page becomes a record. Of pages with equal payloads of some length, one
is stored in full and the others are revisits that refer to it. The index
lists every capture by its address with the host reversed, so that a site's
pages stand together: sorted lines, cut into compressed blocks. A short
directory keeps the first capture of each block. A lookup searches the
directory, opens one block, searches that, and reads one range of one archive
file. Many captures are looked up together, each block being opened once.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.common import scratch_path, stored
from claimspark.session import ship_package

SHORTEST_SHARED = 100
FILE_BYTES = 32 << 20
#: Captures in a block at least; larger indexes get longer blocks, so that the directory stays below this many blocks
#: and one more for each task that writes them.
BLOCK_LINES, MOST_BLOCKS = 3000, 100_000
LONGEST_KEY = 1000
VERSION, END = "WARC/1.1", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CAPTURE = ("key string, page_id long, record_type string, refers_to long, refers_key string, payload_digest string, "
           "payload_bytes long, file string, offset long, length long")
NAMES = [column.split()[0] for column in CAPTURE.split(", ")]
FIELD = re.compile(rb"^([A-Za-z-]+): *(.*?)\r$", re.M)


@dataclass
class Archive:
    """Folders of the archive files, the index blocks and their directory."""

    files: str
    blocks: str
    directory: str


def url_key(url: str | None) -> str:
    """``http://www.Example.com/a?b`` as ``com,example)/a?b``: host reversed, scheme, ``www`` and fragment dropped.

    A key of more than 1,000 characters ends in a digest of the whole instead.
    """
    key = _whole_key(url)
    return key if len(key) <= LONGEST_KEY else key[:LONGEST_KEY - 64] + hashlib.sha256(key.encode("utf-8", "replace")).hexdigest()


def _whole_key(url: str | None) -> str:
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url or ""
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port and port not in (80, 443) else ''}){path}"


def _record(payload: Column) -> Column:
    """A page's record without the two empty lines at its end."""
    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    def address(url: str) -> Column:
        return F.regexp_replace(url, r"[\x00-\x20\x7f]+", "%20")

    full = F.col("refers_to").isNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(full, payload).otherwise(F.lit("")))
    return F.concat(
        F.lit(f"{VERSION}\r\n"), field("WARC-Type", F.when(full, "response").otherwise("revisit")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        field("WARC-Target-URI", address("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        field("WARC-Refers-To-Target-URI", address("refers_url")), field("WARC-Profile", F.when(~full, PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)


def write_archive(pages: DataFrame, target: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  shortest: int = SHORTEST_SHARED, block_lines: int = BLOCK_LINES) -> Archive:
    """Write a record for each page below ``target`` (a new folder), and the index of them all.

    The payload is the page's text in UTF-8; null is empty. Of payloads of
    ``shortest`` bytes or more that are equal, the page with the smallest id
    is stored and the others revisit it. A null address is left out of the
    record. Page ids are whole numbers; rows that repeat one are records of
    their own.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    sums = rows.select("page_id", "url", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("bytes"))
    total = sums.agg(F.count("*").alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).first()
    records = max(1, total["n"] * FILE_BYTES // max(total["bytes"], FILE_BYTES))
    first = sums.filter(F.col("bytes") >= shortest).groupBy("digest") \
        .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("first"), F.count("*").alias("n")) \
        .filter("n > 1").select("digest", "first")
    again = sums.join(first, "digest").filter("first.page_id <> page_id") \
        .select("page_id", "digest", F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_url")).distinct()
    # Stored first, so that its size is known: unless pages repeat a lot, their texts needn't move for this join.
    told = rows.withColumn("digest", F.sha2("html", 256)).join(stored(again, "revisits"), ["page_id", "digest"], "left")
    archive = Archive(f"{target}/files", f"{target}/blocks", f"{target}/directory")
    told.select(_record(F.col("html")).alias("value")) \
        .write.option("lineSep", END).option("maxRecordsPerFile", records).text(archive.files)
    _write_index(spark, archive, max(block_lines, -(-total["n"] // MOST_BLOCKS)))
    return archive


def captures_in(content: bytes) -> Iterator[tuple]:
    """Every record of an archive file: key, page, type, page referred to and its key, digest, payload bytes, offset, length."""
    at = 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        fields = {name.decode(): value.decode("utf-8", "replace") for name, value in FIELD.findall(content[at:head + 1])}
        end = head + 4 + int(fields["Content-Length"])
        payload = content[content.index(b"\r\n\r\n", head + 4) + 4:end]
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
        page, other = (int(fields[f][10:-1]) if f in fields else None for f in ("WARC-Record-ID", "WARC-Refers-To"))
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"page {page}: the payload doesn't have the digest of its record")
        other_key = url_key(fields.get("WARC-Refers-To-Target-URI")) if kind == "revisit" else None
        yield url_key(fields.get("WARC-Target-URI")), page, kind, other, other_key, digest, len(payload), at, end - at
        at = end + len(END)


def _captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [name for name in NAMES if name != "file"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows = pd.DataFrame(captures_in(content), columns=names)
            yield rows.astype({"page_id": "Int64", "refers_to": "Int64"}).assign(file=path.rsplit("/", 1)[-1])[NAMES]


def _compressed(block_lines: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def block(lines: list[str]) -> pd.DataFrame:
        key, page = json.loads(lines[0])[:2]
        return pd.DataFrame({"first_key": [key], "first_page": pd.array([page], "Int64"), "captures": len(lines),
                             "block": [zlib.compress("\n".join(lines).encode())]})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines: list[str] = []
        for batch in batches:
            rows = batch.astype({"page_id": "Int64", "refers_to": "Int64"}).astype(object)
            lines += [json.dumps([None if pd.isna(v) else v for v in row]) for row in rows.itertuples(index=False)]
            while len(lines) >= block_lines:
                yield block(lines[:block_lines])
                lines = lines[block_lines:]
        if lines:
            yield block(lines)

    return blocks


def _write_index(spark: SparkSession, archive: Archive, block_lines: int) -> None:
    """Read the archive files back, sort their captures, and write the blocks and the directory."""
    files = spark.read.format("binaryFile").load(archive.files).select("path", "content")
    # Stored first: finding the ranges of keys would read the archives a second time.
    stored(files.mapInPandas(_captures, CAPTURE), "captures") \
        .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id") \
        .mapInPandas(_compressed(block_lines), "first_key string, first_page long, captures int, block binary") \
        .withColumn("block_id", F.monotonically_increasing_id()).write.parquet(archive.blocks)
    spark.read.parquet(archive.blocks).select("block_id", "first_key", "first_page").write.parquet(archive.directory)


def _place(key: str, page: int | None) -> tuple:
    """Where a capture stands in the order of the index; a page without an id comes first."""
    return key, page is not None, page or 0


class Directory:
    """The first capture of every block, in order. Its length is bounded (see ``MOST_BLOCKS``)."""

    def __init__(self, spark: SparkSession, archive: Archive) -> None:
        rows = sorted((_place(r["first_key"], r["first_page"]), r["block_id"]) for r in spark.read.parquet(archive.directory).collect())
        self.firsts, self.blocks = [first for first, _ in rows], [block for _, block in rows]

    def near(self, low: tuple, high: tuple) -> list[int]:
        """The blocks that can hold captures from ``low`` to ``high``."""
        return self.blocks[max(0, bisect_left(self.firsts, low) - 1):bisect_right(self.firsts, high)]


def _lines(block: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(block).decode().split("\n")]


def _table(lines: list[list]) -> pd.DataFrame:
    # Whole numbers stay whole beside nulls.
    return pd.DataFrame(lines, columns=NAMES, dtype=object).astype(dict.fromkeys(
        ["page_id", "refers_to", "payload_bytes", "offset", "length"], "Int64"))


def _expanded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in batch["block"]:
            yield _table(_lines(block))


def _searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block, keys, pages in zip(batch["block"], batch["keys"], batch["pages"], strict=True):
            lines = _lines(block)
            places = [_place(*line[:2]) for line in lines]
            asked = [_place(key, int(page)) for key, page in zip(keys, pages, strict=True)]
            yield _table([line for a in asked for line in lines[bisect_left(places, a):bisect_right(places, a)]])


def look_up(spark: SparkSession, archive: Archive, wanted: DataFrame) -> DataFrame:
    """The captures that have a ``(key, page_id)`` of ``wanted``; nulls and repeated rows in it don't count.

    The directory names the block of each, and every block that is named is
    opened once and searched for all that it may hold.
    """
    directory = Directory(spark, archive)

    @F.pandas_udf("array<long>")
    def near(keys: pd.Series, pages: pd.Series) -> pd.Series:
        places = [_place(key, int(page)) for key, page in zip(keys, pages, strict=True)]
        return pd.Series([directory.near(p, p) for p in places], dtype=object)

    asked = wanted.select("key", "page_id").dropna().distinct().withColumn("block_id", F.explode(near("key", "page_id"))) \
        .groupBy("block_id").agg(F.collect_list("key").alias("keys"), F.collect_list("page_id").alias("pages"))
    return spark.read.parquet(archive.blocks).join(asked, "block_id").select("block", "keys", "pages").mapInPandas(_searched, CAPTURE)


def captures(spark: SparkSession, archive: Archive) -> DataFrame:
    """All captures of the index; a revisit has the payload length of the page that it refers to, which is looked up."""
    listed = spark.read.parquet(archive.blocks).select("block").mapInPandas(_expanded, CAPTURE)
    revisits = listed.filter("record_type = 'revisit'")
    full = look_up(spark, archive, revisits.select(F.col("refers_key").alias("key"), F.col("refers_to").alias("page_id"))) \
        .filter("record_type = 'response'") \
        .select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full")).distinct()
    resolved = revisits.join(full, ["refers_to", "payload_digest"]).withColumn("payload_bytes", F.col("full")).select(*NAMES)
    return listed.filter("record_type = 'response'").unionByName(resolved)


def find_captures(spark: SparkSession, archive: Archive, url: str) -> list[dict]:
    """The captures of one address: one search in the directory, and one in each block that can hold it."""
    key = url_key(url)
    near = Directory(spark, archive).near((key,), (key, True, float("inf")))
    found = []
    for row in spark.read.parquet(archive.blocks).filter(F.col("block_id").isin(near)).select("block").toLocalIterator():
        lines = _lines(row["block"])
        keys = [line[0] for line in lines]
        found += [dict(zip(NAMES, line, strict=True)) for line in lines[bisect_left(keys, key):bisect_right(keys, key)]]
    return sorted(found, key=lambda c: _place(key, c["page_id"]))


def read_payload(spark: SparkSession, archive: Archive, capture: dict) -> bytes:
    """The payload of a response, read as one range of its archive file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{archive.files}/{capture['file']}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(capture["offset"])
        record = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
    finally:
        stream.close()
    return record.split(b"\r\n\r\n", 2)[2]


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new archive in the shared folder and list its captures."""
    spark = pages.sparkSession
    return captures(spark, write_archive(pages, scratch_path(spark, "archive")))
