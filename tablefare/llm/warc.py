"""Web archives (WARC 1.1) compressed record by record with a shared Zstandard dictionary.

A file starts with a skippable frame that holds the dictionary. Every record is a
frame of its own, so a reader decodes one at a time and needs no more memory
than the largest record. A page whose payload another page has too is written as
a revisit that refers to that page and leaves the payload out.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefare.llm.storage import open_folder, write_file

#: Marks the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
FILES = "file string, folder string, records long"
READ_BYTES = 2**16
RECORDS = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)
_NAME = "urn:page:"


def train_dictionary(pages: DataFrame, samples: int = 400, size: int = 2**16) -> bytes:
    """A compression dictionary from the starts of at most ``samples`` pages."""
    order = F.xxhash64("page_id", "url")
    # Cut before sorting: every task sends its first rows to the driver.
    starts = pages.where("length(html) > 0").select(
        order.alias("order"), "page_id", F.substring("html", 1, 20_000).alias("start")
    )
    texts = [r["start"].encode() for r in starts.orderBy("order", "page_id").limit(samples).collect()]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to learn from
        return b"WARC/1.1\r\nWARC-Type: response\r\n" + b"".join(texts)[:size]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, date: str, payload: bytes, first: int | None) -> bytes:
    """One record: a response, or a revisit if another page ``first`` has the payload."""
    revisit = first is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_NAME}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))))
    if revisit:
        head["WARC-Refers-To"] = f"<{_NAME}{first}>"
        head["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives in ``folder``; returns the file table.

    A missing html is an empty payload. Of pages with equal payloads of at least
    ``least_bytes`` bytes the one with the largest page_id is the response and the
    others revisit it; pages without an id, and all rows of that largest id, are
    responses. One file per partition that has rows.
    """
    trained = train_dictionary(pages)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, records = f"{uuid.uuid4().hex}.warc.zst", 0
        press = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(trained), write_checksum=True
        )
        batches = (b for b in batches if len(b))
        start = next(batches, None)
        if start is None:
            return

        def frames() -> Iterator[bytes]:
            nonlocal records
            yield struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained
            for batch in (b for part in ([start], batches) for b in part):
                for row in batch.itertuples():
                    page, first = (None if pd.isna(x) else int(x) for x in (row.page_id, row.first))
                    payload = (row.html or "").encode("utf-8", "replace")
                    yield press.compress(record(page, row.url, row.date, payload, first))
                    records += 1

        write_file(folder, name, frames())
        yield pd.DataFrame([[name, folder, records]], columns=["file", "folder", "records"])

    known = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("same", F.sha2("html", 256))
    equal = known.where(F.octet_length("html") >= least_bytes).groupBy("same")
    # Stored, so that Spark can split a payload that very many pages have.
    largest = equal.agg(F.max("page_id").alias("first")).checkpoint()
    planned = known.join(largest, "same", "left").select(
        "page_id",
        "url",
        "html",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )
    # Stored before use: a second run of the writers would make other files.
    return planned.mapInPandas(write, FILES).checkpoint()


def read_frames(stream) -> Iterator[bytes]:
    """The decoded frames of an archive, one at a time, by the dictionary at its start."""
    head = stream.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    size = struct.unpack("<I", head[4:])[0]
    trained = stream.read(size)
    if len(trained) != size:
        raise ValueError("the dictionary frame is cut off")
    if trained.startswith(ZSTD_FRAME):
        trained = zstandard.decompress(trained)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))
    rest = stream.read(READ_BYTES)
    while rest:
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                break
            rest = stream.read(READ_BYTES)
            if not rest:
                raise ValueError("the last record is cut off")
        rest = frame.unused_data or stream.read(READ_BYTES)
        yield b"".join(parts)


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix(f"<{_NAME}").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from one record; a ValueError if it contradicts itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1."):
        raise ValueError("a frame does not start with a record header")
    fields = _headers(head)
    kind, size = fields["WARC-Type"], int(fields["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']} is not as long as its header says")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    full = int(_headers(http)["Content-Length"])
    known = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != full or digest(payload) != known):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page, first = _page(fields["WARC-Record-ID"]), _page(fields.get("WARC-Refers-To"))
    content = payload if kind == "response" else None
    return page, fields.get("WARC-Target-URI"), content, full, known, kind, first


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives that ``files`` (file, folder, records) names.

    Lengths, headers, digests and the number of records are checked; an archive
    that fails ends the job. A revisit has no payload of its own, but tells the
    size and digest of the full one.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples():
                system, path = open_folder(file.folder)
                rows, size, seen = [], 0, 0
                with system.open_input_stream(f"{path}/{file.file}") as stream:
                    for data in read_frames(stream):
                        found = parse_record(data)
                        rows.append(found if with_payload else (*found[:2], None, *found[3:]))
                        seen, size = seen + 1, size + len(data)
                        if size > 2**25:
                            yield _frame(rows, names)
                            rows, size = [], 0
                if seen != file.records:
                    raise ValueError(f"{file.file} holds {seen} records, not {file.records}")
                yield _frame(rows, names)

    # A number of its own, since Spark would merge so few small rows into one task.
    return files.repartition(max(1, files.count()), "file").mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
