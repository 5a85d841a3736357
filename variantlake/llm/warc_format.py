"""Read and write WARC 1.1 records (ISO 28500), one gzip member each, and build the URL keys that index them."""

import re
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_URL_PATTERN = re.compile(
    r"(?:[^/?#]*://)?(?:[^/?#]*@)?([^/?#]*?)(:[0-9]*)?([/?][^#]*)?(?:#.*)?"
)
_NEEDS_ESCAPE = re.compile(r"[^!-~]")
_GZIP_WBITS = 31


class Page(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL percent-encoded for use in a header or index line: printable ASCII without spaces."""
        url = self.url or ""
        return quote(url, safe=string.punctuation) if _NEEDS_ESCAPE.search(url) else url

    @property
    def number(self) -> str:
        return "-" if self.page_id is None else str(self.page_id)

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.uri} {self.number} {digest}').urn}>"


class Record(NamedTuple):
    fields: dict[str, str]
    payload: bytes

    def page(self, prefix: str = "WARC-") -> Page:
        """Return the record's page or, with the prefix `WARC-Refers-To-`, the original page it refers to."""
        raw_id = self.fields[f"{prefix}Page-ID"]
        return Page(
            None if raw_id == "-" else int(raw_id), self.fields[f"{prefix}Target-URI"]
        )


def url_key(url: str | None) -> str:
    """Build a SURT-style key such as `org,example,www)/a?b`. Reversed host labels sort a site with its subdomains."""
    host, port, path_and_query = _URL_PATTERN.fullmatch(Page(None, url).uri).groups("")
    return (
        f"{','.join(reversed(host.lower().split('.')))}{port}){path_and_query or '/'}"
    )


def capture_key(page: Page) -> str:
    """Return the index line prefix that identifies this page."""
    return f"{url_key(page.url)} {page.number} "


def gzip_member(content: bytes, level: int) -> bytes:
    return zlib.compress(content, level, _GZIP_WBITS)


def gunzip(member: bytes) -> bytes:
    return zlib.decompress(member, _GZIP_WBITS)


def write_record(
    page: Page, date: str, payload: bytes, digest: str, original: Page | None = None
) -> bytes:
    """Serialize a response record or, if `original` is given, a revisit record with only the HTTP headers."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.number,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Page-ID": original.number,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def read_record(content: bytes) -> Record:
    header, _, body = content.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or len(body) != int(fields["Content-Length"]) + 4
    ):
        raise ValueError("this is not one whole WARC record")
    return Record(fields, body[body.index(b"\r\n\r\n") + 4 : -4])
