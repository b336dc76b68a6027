"""Derivatives of archived web pages: a metadata and a plain-text conversion record for each response.

Both records follow WARC 1.1 and point back to the response they come from:
WARC-Refers-To holds its record id, and its target URI, date and payload digest
are carried over, so a derivative can be traced without opening the archive
it was made from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.batches import map_rows

RECORDS = (
    "response_key long, record_type string, record_id string, refers_to string, target_uri string, "
    "block_digest string, headers string, block string"
)

_OPENING = re.compile(r"<(?:(!--)|(/?)([a-z][a-z0-9]*)|[!?/])", re.I)
_STOP = re.compile("[>\"']")
_HREF = re.compile(r"""(?:[^"']|"[^"]*"|'[^']*')*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template")}
_TITLE_END = re.compile("</title", re.I)
_BREAKS = frozenset(
    "address article aside blockquote body br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 head header hr li main nav "
    "ol p pre section table td th title tr ul".split()
)


class Page(NamedTuple):
    """What derivatives tell about an HTML page."""

    title: str | None
    links: list[str]
    text: str


def _tag_end(page: str, at: int) -> int:
    """Where the tag that goes on at ``at`` ends, minding quoted values; 0 when a quote or the tag stays open."""
    while stop := _STOP.search(page, at):
        if stop[0] == ">":
            return stop.end()
        at = page.find(stop[0], stop.end()) + 1
        if not at:
            return 0
    return 0


def read_page(page: str) -> Page:
    """The title, the links and the visible text of a page, one line for each block of it.

    The page is read once from front to back, so that broken pages take no
    longer than sound ones: when a quote turns out to be never closed, tags
    from there on end at the next ">", and when none follows, all is text.
    """
    title, links, parts = None, [], []
    at, last_end, quotes = 0, page.rfind(">"), True
    while tag := _OPENING.search(page, at):
        comment, closing, name = tag.groups()
        name = (name or "").lower()
        parts.append(page[at : tag.start()])
        if comment:
            parts.append(" ")
            at = page.find("-->", tag.end()) + 3
            if at < 3:
                at = len(page)
            continue
        if name in _HIDDEN and not closing:
            parts.append(" ")
            end = _HIDDEN[name].search(page, tag.end())
            at = end.end() if end else len(page)
            continue
        if last_end < tag.end():
            at = tag.start()
            break
        end = _tag_end(page, tag.end()) if quotes else 0
        if not end:
            quotes, end = False, page.find(">", tag.end()) + 1
        if name == "a" and not closing and (link := _HREF.match(page, tag.end(), end)):
            links.append(html.unescape(next(filter(None, link.groups()), "")))
        elif name == "title" and not closing and title is None:
            close = _TITLE_END.search(page, end)
            title = html.unescape(page[end : close.start()]) if close else ""
        if name in _BREAKS:
            parts.append("\n")
        at = end
    parts.append(page[at:])
    lines = (_one_line(line) for line in html.unescape("".join(parts)).split("\n"))
    return Page(title or None, links, "\n".join(filter(None, lines)))


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(text: str) -> str:
    return " ".join(text.split())


def page_facts(page: Page, uri: str, payload_digest: str, source_headers: str) -> str:
    """The block of a metadata record: title, links and where the page came from, one field a line."""
    fields = [("title", page.title)] if page.title else []
    for link in page.links:
        try:
            fields.append(("outlink", urljoin(uri, link)))
        except ValueError:  # not an address, such as one with an open bracket
            fields.append(("outlink", link))
    fields.append(("source-payload-digest", payload_digest))
    fields += [("source-header", line) for line in source_headers.splitlines() if line.strip()]
    return "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields)


def derive(rows, derived_at: str) -> Iterator[tuple]:
    """The two derivative records of each response."""
    for key, record_id, uri, date, source_headers, page in rows:
        payload = page or b""
        page, uri = read_page(payload.decode()), (uri or b"").decode()
        payload_digest = digest(payload)
        source = (record_id or b"").decode() or f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {payload_digest}').urn}>"
        facts = page_facts(page, uri, payload_digest, (source_headers or b"").decode())
        for kind, content_type, block in (
            ("metadata", "application/warc-fields", facts),
            ("conversion", "text/plain; charset=utf-8", page.text),
        ):
            body = block.encode()
            own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source}').urn}>"
            headers = {
                "WARC-Type": kind,
                "WARC-Record-ID": own,
                "WARC-Refers-To": source,
                "WARC-Refers-To-Target-URI": _one_line(uri),
                "WARC-Refers-To-Date": (date or b"").decode(),
                "WARC-Target-URI": _one_line(uri),
                "WARC-Date": derived_at,
                "WARC-Block-Digest": digest(body),
                "Content-Type": content_type,
                "Content-Length": str(len(body)),
            }
            lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
            yield key, kind, own, source, uri, headers["WARC-Block-Digest"], f"WARC/1.1\r\n{lines}\r\n", block


def build_derivatives(responses: DataFrame, derived_at: datetime | None = None) -> DataFrame:
    """Two records, metadata and conversion, for every row of ``responses``.

    They are dated ``derived_at``, by default the time of this call.
    ``responses`` has response_key, record_id, target_uri, date, http_headers
    and payload (HTML).  Any of them may be missing: a response without
    record id gets one from its address and payload, so equal captures share
    it; an empty payload gives an empty conversion.  Headers end with the
    blank line, so headers, block and two line breaks are a WARC record.
    """
    columns = ["response_key", "record_id", "target_uri", "date", "http_headers", "payload"]
    stamp = (derived_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return map_rows(responses.select(*columns), lambda rows: derive(rows, stamp), RECORDS)


def derive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derivative records of every stored page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    missing = F.lit(None).cast("string")
    responses = pages.select(
        F.col("page_id").alias("response_key"),
        missing.alias("record_id"),
        F.col("url").alias("target_uri"),
        missing.alias("date"),
        missing.alias("http_headers"),
        F.col("html").alias("payload"),
    )
    return build_derivatives(responses).withColumnRenamed("response_key", "page_id")
