"""Web pages as WARC archives, written and read back in chunks.

No record block is longer than ``CHUNK`` bytes: longer payloads continue in
segments, as the WARC format provides.  Read back, an archive is a table of chunks
(record id, chunk number, bytes).  A record's digest is computed from
its chunks one after another, so no task ever holds a whole large payload.

Pages with the payload of another page are ``revisit`` records without
payload, which name that page.  Archives are written and read with Spark's text
source, so they can lie in any store Spark reaches.  The records of an archive
start with the same two lines, which hold a random id; that is where reading splits them.
"""

from __future__ import annotations

import hashlib
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import ship_package, work_path
from churnlens.sources.tables import read_table

CHUNK = 64 << 10
LEAST_REVISIT = 1000     # smaller payloads are stored every time
END = "\r\n"
CHUNK_COLUMNS = ("record_id string, chunk int, page_id long, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, payload binary")


def record_start(archive_id: str) -> str:
    """The first lines of every record of an archive."""
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{END}"


def with_revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its size and digest, and ``refers_to`` for repeated payloads.

    Of pages with equal payloads of ``least`` bytes or more, the one with the largest id keeps it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("digest"))
    keepers = (rows.where(F.col("payload_bytes") >= least).groupBy("digest")
               .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("pages"))
               .where(F.col("pages") > 1).drop("pages"))
    # Stored, its size is known: Spark then joins a small table without moving the payloads.
    path = work_path(pages.sparkSession, "repeated-pages")
    keepers.write.parquet(path)
    return (rows.join(pages.sparkSession.read.parquet(path), "digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") < F.col("keeper"), F.col("keeper"))).drop("keeper"))


def write_archive(pages: DataFrame, path: str, chunk: int = CHUNK) -> str:
    """Write a WARC record per row of ``pages`` to the new folder ``path``; returns the archive's id."""
    archive_id = str(uuid.uuid4())
    rows = with_revisits(pages).withColumn("record", F.uuid())
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}Content-Length: "),
                    "payload_bytes", F.lit(END * 2))
    last = F.when(revisit, 0).otherwise(F.greatest(F.ceil(F.col("payload_bytes") / chunk) - 1, F.lit(0)))
    segments = rows.select("*", http.alias("http"), last.cast("int").alias("last"),
                           F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk"))
    first, segmented = F.col("chunk") == 0, F.col("last") > 0
    part = F.when(~revisit, F.substring("payload", F.col("chunk") * chunk + 1, F.lit(chunk)).cast("string"))
    block = F.concat(F.when(first, F.col("http")).otherwise(""), F.coalesce(part, F.lit("")))

    def header(name: str, value: F.Column | str, when: F.Column | None = None) -> F.Column:
        line = F.concat(F.lit(f"{name}: "), value, F.lit(END))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    record_id = F.concat(F.lit("<urn:uuid:"), "record", F.when(first, "").otherwise(F.concat(F.lit("#"), "chunk")),
                         F.lit(">"))
    record = F.concat(
        F.lit(record_start(archive_id)),
        header("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", ""), first),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), revisit),
        header("Page-ID", F.col("page_id").cast("string"), first),
        header("Refers-To-Page-ID", F.col("refers_to").cast("string"), revisit),
        header("WARC-Segment-Number", (F.col("chunk") + 1).cast("string"), segmented),
        header("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:uuid:"), "record", F.lit(">")), ~first),
        header("WARC-Segment-Total-Length", (F.col("payload_bytes") + F.octet_length("http")).cast("string"),
               segmented & (F.col("chunk") == F.col("last"))),
        header("Content-Type", F.lit("application/http; msgtype=response"), first),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)
    segments.select(record.alias("value")).write.option("lineSep", END * 2).option("compression", "gzip").text(path)
    return archive_id


def parse_record(record: bytes) -> tuple:
    """The chunk (see ``CHUNK_COLUMNS``) held by one record, given from behind its first two lines."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split(END))
    block = rest[:int(fields["Content-Length"])]
    if len(block) < int(fields["Content-Length"]):
        raise ValueError(f"record {fields['WARC-Record-ID']} is cut off")
    chunk = int(fields.get("WARC-Segment-Number", 1)) - 1
    if chunk:
        return fields["WARC-Segment-Origin-ID"], chunk, None, None, None, None, None, block
    http, _, payload = block.partition(b"\r\n\r\n")
    page, refers_to = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
    return (fields["WARC-Record-ID"], 0, page and int(page), fields["WARC-Type"], refers_to and int(refers_to),
            int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload)


def read_chunks(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The chunk table of an archive: one row per record or segment, with the page's fields at chunk 0."""
    ship_package(spark)
    names = [c.split()[0] for c in CHUNK_COLUMNS.split(", ")]

    def parse(batches):
        for batch in batches:
            rows = pd.DataFrame([parse_record(r) for r in batch["record"]], columns=names)
            yield rows.astype({c: "Int64" for c in ("page_id", "refers_to", "payload_bytes")})

    records = spark.read.option("lineSep", record_start(archive_id)).text(path)
    return (records.where(F.length("value") > 0).select(F.col("value").cast("binary").alias("record"))
            .mapInPandas(parse, CHUNK_COLUMNS))


def checked_records(chunks: DataFrame) -> DataFrame:
    """One row per record of a chunk table, its size and digest computed from the chunks.

    Raises an error if a payload differs from what its record says.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def finish(first, size, digest) -> tuple:
        if first.record_type != "revisit" and (size, digest.hexdigest()) != (first.payload_bytes, first.payload_digest):
            raise ValueError(f"the payload of page {first.page_id} is damaged")
        return tuple(getattr(first, c) for c in columns)

    def digest_in_turn(batches):
        first, size, digest = None, 0, None
        for batch in batches:
            done = []
            for row in batch.astype({c: object for c in ("page_id", "refers_to", "payload_bytes")}).itertuples():
                if row.chunk == 0:
                    if first is not None:
                        done.append(finish(first, size, digest))
                    first, size, digest = row._replace(payload=None), 0, hashlib.sha1()
                size += len(row.payload)
                digest.update(row.payload)
            yield as_frame(done)
        if first is not None:
            yield as_frame([finish(first, size, digest)])

    def as_frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype(
            {c: "Int64" for c in ("page_id", "refers_to", "payload_bytes")})

    in_turn = chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk")
    return in_turn.mapInPandas(digest_in_turn, "page_id long, payload_bytes long, payload_digest string, "
                                               "record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a new archive, read it back and list its records.

    A null page counts as empty.  Rows repeating a page id get a record each.
    """
    path = work_path(spark, "warc")
    archive_id = write_archive(read_table(spark, data_dir, "pages"), path)
    return checked_records(read_chunks(spark, path, archive_id))
