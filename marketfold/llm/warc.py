"""Web archives: WARC records, one Zstandard frame each, with a shared dictionary at the front."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.files import create, open_stream, task_file
from marketfold.llm.token_files import over_files
from marketfold.session import materialize, new_run_dir

# The skippable frame that holds a dictionary for all later frames of the file.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64_000
SAMPLE_BYTES = 4_000_000
MIN_REVISIT_BYTES = 1000
READ_BYTES = 1 << 20

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary, problem string")


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages with their ``payload``, its ``digest``, and ``refers_to``: of equal payloads of ``min_bytes``
    or more, the page with the largest id is kept whole and the others refer to it. Pages that share an id
    are told apart by their digests, which shorter payloads do not have."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    all_pages = (pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
                 .withColumn("digest", F.when(F.length("payload") >= min_bytes, F.sha1("payload"))))
    # Only ids and digests move to find equal payloads; the pages themselves move once, by their id.
    digests = materialize(all_pages.where("digest is not null").select("page_id", "digest"), "page-digests")
    last = materialize(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"), "page-copies")
    revisits = digests.join(last, "digest").where("page_id < refers_to").distinct()
    return all_pages.join(revisits, ["page_id", "digest"], "left")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header of its page, whose Content-Length still tells the
    size of the payload, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", "".join((url or "").split())),
              ("WARC-Payload-Digest", f"sha1:{hashlib.sha1(payload).hexdigest()}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields[3:3] = [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from sample records, or nothing where they are too few or too small for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write every page as a record of a ``.warc.zst`` file; returns the files as ``path`` and ``records``.

    Each task writes one file as it goes. Its dictionary is trained on the records that it sees first,
    up to 4 MB of them. A null or empty page is a record without payload, and a null id or url is an empty
    field. Repeated ids keep all their records. An empty table gives no files.
    """
    folder = new_run_dir(pages.sparkSession, "web-archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record_bytes(*row, date) for batch in batches
                   for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))))
        samples, size = [], 0
        for record in records:
            samples.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not samples:
            return
        dictionary = train_dictionary(samples)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        path, written = task_file(folder, 0, ".warc.zst"), 0
        with create(path) as file:
            file.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
            for source in (samples, records):
                for record in source:
                    file.write(compressor.compress(record))
                    written += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [written]})

    return materialize(mark_revisits(pages, min_bytes).mapInArrow(write, "path string, records long"), "archive-list")


def frames(file) -> Iterator[bytes]:
    """The content of each Zstandard frame of an open archive, read with the dictionary at its front."""
    head = file.read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    dictionary, data = b"", head
    if magic == DICTIONARY_MAGIC:
        dictionary, data = file.read(size), b""
        if dictionary[:4] == zstandard.FRAME_HEADER:
            dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    while data or (data := file.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(READ_BYTES)):
                raise EOFError("the last frame is not complete")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def page_number(urn: str) -> int | None:
    """The page id in a record id of this writer, or None in any other."""
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.removeprefix("-").isdigit() else None


def parse_record(data: bytes) -> dict:
    """Fields of one record. ``problem`` names the first check that it fails: version line, header
    fields, lengths, payload digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
    out = {"page_id": page_number(fields.get("WARC-Record-ID", "")), "url": fields.get("WARC-Target-URI"),
           "record_type": fields.get("WARC-Type"), "refers_to": page_number(fields.get("WARC-Refers-To", "")),
           "payload_bytes": None, "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
           "payload": None, "problem": None}
    if not lines[0].startswith("WARC/1."):
        return out | {"problem": "version"}
    if not {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= fields.keys():
        return out | {"problem": "header fields"}
    length = fields["Content-Length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "record length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    told = [line[15:].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    if not told or not told[0].isdigit():
        return out | {"problem": "payload length"}
    out["payload_bytes"] = int(told[0])
    if out["record_type"] == "revisit":
        return out
    if len(payload) != out["payload_bytes"]:
        return out | {"problem": "payload length"}
    if hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
        return out | {"problem": "payload digest"}
    return out | {"payload": payload}


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives in ``path``, one frame at a time, with what is wrong with it in
    ``problem`` (null for a sound record). A file that ends inside a frame fails the job."""
    names = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "problem")
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string())
    schema = pa.schema(list(zip(names, kinds)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                with open_stream(path) as file:
                    for data in frames(file):
                        held.append(parse_record(data))
                        size += len(data)
                        if size >= SAMPLE_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return over_files(files.select("path")).mapInArrow(read, RECORDS)
