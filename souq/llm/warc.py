"""WARC archives: writing pages, and rewriting whole-file gzip streams record by record.

Some crawls store an archive as one gzip stream, so no record can be read
without inflating everything before it.  The normaliser inflates such a file
once, writes every record as a gzip member of its own and adds an index of
offsets beside the file.  It can also turn records with a known payload into
revisits that refer to the first one.

Files are opened through their URI, so archives may lie in any store that
pyarrow knows.  Tasks write files under new names and report them only when
they are complete; what a lost task leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage

_CHUNK = 1 << 16
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_HEADER = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)\r?$", re.M)
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")

RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
INDEX = f"archive string, record long, offset long, length long, {RECORD}"


def store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path behind a URI or a plain path."""
    uri = re.sub(r"^file:/+", "/", uri)
    return (pyarrow.fs.LocalFileSystem(), uri) if uri.startswith("/") else pyarrow.fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str) -> bytes:
    """One uncompressed response record."""
    lines = ["WARC/1.1", "WARC-Type: response", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + _UNSAFE.sub(lambda c: f"%{ord(c.group()):02X}", url))
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(_HTTP) + len(payload)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "replace") + _HTTP + payload + b"\r\n\r\n"


def write_monolithic(pages: DataFrame, folder: str, *, date: str, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives of one gzip stream each.

    Returns ``archive, record, page_id, payload_digest``, a row for every page;
    ``record`` counts from 0 in its archive.  A null html is an empty payload.
    An archive is closed once it holds ``archive_bytes`` of records.
    """

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = store(folder)
        out, rows = None, []

        def finish() -> pd.DataFrame:
            out.write(packer.flush())
            out.close()
            return pd.DataFrame(rows, columns=["archive", "record", "page_id", "payload_digest"]).astype({"page_id": "Int64"})

        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["page_id"]]
            for page_id, url, html in zip(ids, batch["url"], batch["html"]):
                if out is None:
                    name, held, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
                    out, packer = files.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(1, wbits=31)
                payload = (html or "").encode("utf-8", "replace")
                digest = payload_digest(payload)
                record = record_bytes(page_id, url, date, payload, digest)
                out.write(packer.compress(record))
                rows.append((f"{folder}/{name}", len(rows), page_id, digest))
                held += len(record)
                if held >= archive_bytes:
                    yield finish()
                    out = None
        if out is not None:
            yield finish()

    files, root = store(folder)
    files.create_dir(root)
    return cut_lineage(pages.select("page_id", "url", "html").mapInPandas(written, "archive string, record long, page_id long, payload_digest string"))


class Records:
    """Records of a gzip file, in order: ``(headers, block)``; the file is inflated once, in pieces."""

    def __init__(self, file: BinaryIO):
        self.file, self.inflater, self.rest, self.held = file, zlib.decompressobj(31), b"", bytearray()

    def _more(self) -> bool:
        data = self.rest
        if self.inflater.eof:
            # What follows a finished gzip member belongs to the next one.
            data, self.inflater = self.inflater.unused_data, zlib.decompressobj(31)
        data = data or self.file.read(_CHUNK)
        if not data:
            return False
        self.held += self.inflater.decompress(data, _CHUNK)
        self.rest = self.inflater.unconsumed_tail
        return True

    def __iter__(self) -> Iterator[tuple[bytes, bytes]]:
        while True:
            while (end := self.held.find(b"\r\n\r\n")) < 0:
                if not self._more():
                    if self.held.strip():
                        raise EOFError("the archive ends within a record")
                    return
            headers = bytes(self.held[: end + 4])
            size = end + 4 + int(dict((k.lower(), v) for k, v in _HEADER.findall(headers))[b"content-length"])
            while len(self.held) < size + 4:
                if not self._more():
                    raise EOFError("the archive ends within a record")
            block = bytes(self.held[end + 4 : size])
            del self.held[: size + 4]
            yield headers, block


def _described(headers: bytes, block: bytes) -> tuple:
    """The ``RECORD`` columns of one record; a response is measured, a revisit believed."""
    fields = {k.lower(): v.decode("utf-8", "replace") for k, v in _HEADER.findall(headers)}
    number = lambda name: int(fields[name]) if name in fields else None
    kind = fields[b"warc-type"]
    if kind == "revisit":
        return number(b"page-id"), number(b"payload-length"), fields[b"warc-payload-digest"].removeprefix("sha1:"), kind, number(b"refers-to-page-id")
    payload = block.partition(b"\r\n\r\n")[2] if b"application/http" in headers else block
    return number(b"page-id"), len(payload), payload_digest(payload), kind, None


def _revisit(headers: bytes, block: bytes, refers_to: int | None) -> tuple[bytes, bytes]:
    """A response turned into a revisit: its HTTP header without the payload."""
    head, _, payload = block.partition(b"\r\n\r\n")
    head += b"\r\n\r\n"
    extra = [b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", b"Payload-Length: %d" % len(payload)]
    if refers_to is not None:
        extra.append(b"Refers-To-Page-ID: %d" % refers_to)
    headers = headers.replace(b"WARC-Type: response", b"WARC-Type: revisit", 1)
    headers = re.sub(rb"(?im)^content-length:[^\r\n]*", b"\r\n".join([*extra, b"Content-Length: %d" % len(head)]), headers)
    return headers, head


def normalise(archives: DataFrame, folder: str, revisits: DataFrame | None = None) -> DataFrame:
    """Rewrite every archive into ``folder`` with a gzip member for each record.

    ``archives`` has ``archive`` (URI of a gzip file of any layout), each once.
    ``revisits`` (``archive, record, refers_to``) names records to store
    without their payload.  A tab-separated index (offset, length, type, page
    id, digest) is written beside each new file as ``.idx``.  Returns ``source,
    archive, records``.  An archive that breaks off within a record is an error.
    """
    if revisits is None:
        jobs = archives.select("archive", F.array().cast("array<struct<record: long, refers_to: long>>").alias("revisits"))
    else:
        own = revisits.groupBy("archive").agg(F.collect_list(F.struct("record", "refers_to")).alias("revisits"))  # no more than the archive's records
        jobs = archives.join(own, "archive", "left")

    def rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = store(folder)
        for batch in batches:
            for source, listed in zip(batch["archive"], batch["revisits"]):
                known = {} if listed is None else {row["record"]: row["refers_to"] for row in listed}
                name = f"{uuid.uuid4().hex}.warc.gz"
                origin, path = store(source)
                offset, index = 0, []
                with origin.open_input_stream(path, compression=None) as read, files.open_output_stream(f"{root}/{name}", compression=None) as write:
                    for number, (headers, block) in enumerate(Records(read)):
                        if number in known:
                            headers, block = _revisit(headers, block, known[number])
                        packer = zlib.compressobj(6, wbits=31)
                        member = packer.compress(headers + block + b"\r\n\r\n") + packer.flush()
                        write.write(member)
                        fields = {k.lower(): v.decode("utf-8", "replace") for k, v in _HEADER.findall(headers)}
                        index.append(f"{offset}\t{len(member)}\t{fields[b'warc-type']}\t{fields.get(b'page-id', '')}\t{fields.get(b'warc-payload-digest', '')}\n")
                        offset += len(member)
                with files.open_output_stream(f"{root}/{name}.idx", compression=None) as write:
                    write.write("".join(index).encode())
                yield pd.DataFrame({"source": [source], "archive": [f"{folder}/{name}"], "records": [len(index)]})

    files, root = store(folder)
    files.create_dir(root)
    return cut_lineage(_spread(jobs).mapInPandas(rewritten, "source string, archive string, records long"))


def _spread(archives: DataFrame) -> DataFrame:
    """One task for about one archive; by number, as the rows are too small for Spark to spread them."""
    return archives.repartition(max(1, archives.count()), "archive")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised ``archives`` (``archive``), found through the index beside each: see ``INDEX``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in INDEX.split(", ")]
        for batch in batches:
            for archive in batch["archive"]:
                files, path = store(archive)
                with files.open_input_stream(f"{path}.idx", compression=None) as file:
                    places = [line.split("\t") for line in file.read().decode().splitlines()]
                rows = []
                with files.open_input_stream(path, compression=None) as file:
                    for number, (offset, length, *_) in enumerate(places):
                        data = zlib.decompress(file.read(int(length)), 31)
                        end = data.index(b"\r\n\r\n") + 4
                        rows.append((archive, number, int(offset), int(length), *_described(data[:end], data[end:-4])))
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    return _spread(archives.select("archive")).mapInPandas(read, INDEX)


def repeated_payloads(records: DataFrame) -> DataFrame:
    """Records (``archive, record``) whose payload another record had first, and the page it ``refers_to``.

    The record with the smallest page id is the first one; records without a
    page id come last.
    """
    order = F.struct(F.col("page_id").isNull().alias("none"), "page_id", "archive", "record")
    first = records.groupBy("payload_digest").agg(F.count("*").alias("n"), F.min(order).alias("first")).where("n > 1").select("payload_digest", "first")
    joined = records.join(first, "payload_digest").where((F.col("archive") != F.col("first.archive")) | (F.col("record") != F.col("first.record")))
    return joined.select("archive", "record", F.col("first.page_id").alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) under ``folder`` and read the archives back.

    Pages are written as whole-file streams, then normalised with repeated
    payloads as revisits.  Returns the ``INDEX`` columns, a row for every page.
    """
    written = write_monolithic(pages, f"{folder}/streams", date=date)
    normal = normalise(written.select("archive").distinct(), f"{folder}/archives", repeated_payloads(written))
    return read_archives(normal)
