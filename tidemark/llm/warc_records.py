"""WARC 1.1 records, with a streaming reader and writer for use inside Spark tasks."""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

from pyarrow import fs

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
PAGE_ID_HEADER = "Tidemark-Page-ID"
GZIP_LEVEL = 1

_BLANK_LINE = b"\r\n\r\n"


def compute_labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def normalize_digest(labelled_digest: str | None) -> str | None:
    """Normalize a base16 or base32 digest field to `algorithm:hex`. Any other value is returned unchanged."""
    algorithm, _, value = (labelled_digest or "").partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    value = value.strip().rstrip("=")
    try:
        is_hex = len(value) == 2 * hashlib.new(algorithm).digest_size
        digest = (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value.upper() + "=" * (-len(value) % 8))
        )
    except ValueError:
        return labelled_digest
    return f"{algorithm}:{digest.hex()}"


@dataclass(frozen=True)
class Record:
    """A WARC record: its header fields, excluding `Content-Length`, and its content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def fresh(
        cls, record_type: str, date: str, fields: dict[str, str | None], block: bytes
    ) -> "Record":
        """Create a record with a new unique id. Fields whose value is None are omitted."""
        base_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
        }
        return cls(
            {
                name: value
                for name, value in (base_fields | fields).items()
                if value is not None
            },
            block,
        )

    def get(self, name: str) -> str | None:
        """Return a header field's value, matching its name case-insensitively."""
        if name in self.fields:
            return self.fields[name]
        return next(
            (
                value
                for field_name, value in self.fields.items()
                if field_name.lower() == name.lower()
            ),
            None,
        )

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers and payload. The headers are empty if the block is not an HTTP message."""
        if not (self.get("Content-Type") or "").startswith("application/http"):
            return b"", self.block
        headers, separator, payload = self.block.partition(_BLANK_LINE)
        return headers + separator, payload

    def serialize(self) -> bytes:
        field_lines = (f"{name}: {value}" for name, value in self.fields.items())
        header = "\r\n".join(
            ["WARC/1.1", *field_lines, f"Content-Length: {len(self.block)}"]
        )
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("A record does not begin with its WARC version.")
        fields, name, content_length = {}, "", -1
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name in fields:
                fields[name] += f" {line.strip()}"
                continue
            name, _, value = line.partition(":")
            if name.lower() == "content-length":
                content_length = int(value)
            else:
                fields[name] = value.strip()
        block = stream.read(max(content_length, 0))
        if len(block) != content_length or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("A record is not as long as it says.")
        yield Record(fields, block)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def read_archive(path: str) -> Iterator[Record]:
    """Yield the records of a `.warc` or `.warc.gz` file. Raises `ValueError` if the file is corrupt."""
    filesystem, fs_path = _locate(path)
    with filesystem.open_input_stream(fs_path, compression=None) as raw:
        try:
            yield from _parse_records(
                io.BufferedReader(
                    gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, 1 << 16
                )
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def write_archive(folder: str, date: str, records: Iterable[Record]) -> str:
    """Write records to a uniquely named archive, one gzip member per record, and return its path.

    Each task attempt uses a different file name, so a failed attempt cannot corrupt another attempt's output.
    """
    filename = f"{uuid.uuid4().hex}.warc.gz"
    warcinfo_fields = {
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = Record.fresh(
        "warcinfo",
        date,
        warcinfo_fields,
        b"software: tidemark\r\nformat: WARC File Format 1.1\r\n",
    )
    filesystem, fs_path = _locate(folder)
    filesystem.create_dir(fs_path)
    with filesystem.open_output_stream(
        f"{fs_path}/{filename}", compression=None, buffer_size=1 << 20
    ) as stream:
        stream.write(gzip.compress(warcinfo.serialize(), GZIP_LEVEL, mtime=0))
        for record in records:
            stream.write(gzip.compress(record.serialize(), GZIP_LEVEL, mtime=0))
    return f"{folder}/{filename}"
