"""Writing pages to WARC archives, indexing the captures and reading them back.

Each task writes one archive of gzipped records and leaves a locally sorted run
of index entries. The runs are merged k ways with a loser tree, by URL key and
timestamp, within ranges that together cover all keys, which gives the capture
history of every URL in one global order.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.storage import new_folder, stored

INDEX = "url_key string, captured timestamp, page_id long, run string, file string, start long, length long"
# Archives are read back in stretches of about this many bytes, one task each.
READ_BYTES = 8 << 20
_RECORD = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sort key that keeps the pages of a site together: the host's labels in
    reverse, then path and query. Text that is no URL is its own key."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "") if host else (url or "")


def digest32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, captured: dt.datetime, payload: bytes, first_id: int | None) -> bytes:
    """One WARC record. With ``first_id`` it is a revisit of that page's
    record and leaves the payload out. ``captured`` is in UTC."""
    target = quote(url or f"{_RECORD}{page_id}", safe="%/:=&?~#+!$,;'@()*[]")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD}{page_id}>", f"WARC-Target-URI: {target}",
        f"WARC-Date: {captured:%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: sha1:{digest32(payload)}"]
    if first_id is not None:
        headers += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{_RECORD}{first_id}>"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _utc(seconds: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(seconds))


def parse_record(data: bytes) -> dict:
    """Headers of a record (names in lower case), its ``payload``, and the
    ``payload_bytes`` that its HTTP headers state."""
    head, _, rest = data.partition(b"\r\n\r\n")
    out = dict(re.findall(r"^([\w-]+): (.*?)\r?$", head.decode(), re.MULTILINE))
    out = {k.lower(): v for k, v in out.items()}
    block = rest[: int(out["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = re.search(rb"Content-Length: (\d+)", http)
    return out | {"payload": payload, "payload_bytes": int(size[1])}


def write_archives(pages: DataFrame) -> DataFrame:
    """Write every page to WARC files in the shared folder; returns their index.

    ``pages`` needs ``page_id, url, html, captured``. Null html is an empty
    payload. Of equal payloads the record with the smallest page id holds the
    content and the others revisit it. Records state their time in UTC; an unknown
    time is written as the start of 1970. The index has one row per record, in
    runs that are sorted by URL key and time.
    """
    folder = new_folder(pages, "archives")
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = pages.select("page_id", "url", "html", "captured", digest.alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A task that is repeated writes a new file; only the index of the
        # attempt that succeeds is kept, and with it its file.
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        run = uuid.uuid4().hex
        name, start, entries = f"{path}/{run}.warc.gz", 0, []
        with store.open_output_stream(name, compression=None) as out:
            for df in frames:
                for r in df.itertuples():
                    again = None if r.first_id == r.page_id else int(r.first_id)
                    member = gzip.compress(record(r.page_id, r.url, _utc(r.seconds), (r.html or "").encode(), again), 3, mtime=0)
                    out.write(member)
                    entries.append((url_key(r.url), r.captured, r.page_id, run, f"{run}.warc.gz", start, len(member)))
                    start += len(member)
        if entries:
            yield pd.DataFrame(sorted(entries), columns=[c.split()[0] for c in INDEX.split(", ")])

    seconds = F.coalesce(F.unix_seconds(F.col("captured").cast("timestamp")), F.lit(0)).alias("seconds")
    written = rows.join(first, "digest").select("page_id", "url", "html", "captured", seconds, "first_id").mapInPandas(write, INDEX)
    return stored(written, "capture-runs").withColumn("file", F.concat(F.lit(folder + "/"), "file"))


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node remembers the loser
    of its match, so the next smallest entry costs one path to the root."""
    end = (1,)  # sorts after every (0, entry)
    heads = [(0, e) if (e := next(r, None)) is not None else end for r in runs]
    n = len(runs)
    losers = [0] * n

    def play(node: int) -> int:
        if node >= n:
            return node - n
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
        return winner

    winner = play(1) if n > 1 else 0
    while n and heads[winner] != end:
        yield heads[winner][1]
        entry = next(runs[winner], None)
        heads[winner] = end if entry is None else (0, entry)
        node = (winner + n) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_history(index: DataFrame) -> DataFrame:
    """The index in global order of URL key, time and page id."""

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if not parts:
            return
        df = pd.concat(parts)
        runs = [g.itertuples(index=False, name=None) for _, g in df.groupby("run", sort=False)]
        yield pd.DataFrame(list(merge_runs(runs)), columns=df.columns)

    order = ["url_key", "captured", "page_id"]
    return index.repartitionByRange(*order).sortWithinPartitions("run", *order).mapInPandas(merge, INDEX)


def read_archives(index: DataFrame) -> DataFrame:
    """Read the indexed records back: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to`` and, for responses, ``html``.

    Each task reads some stretches of archives from start to end, so the number of
    tasks follows the size of the archives. Rows come in no particular order."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            out = []
            for file, rows in df.groupby("file"):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as f:
                    for r in rows.sort_values("start").itertuples():
                        f.seek(r.start)
                        x = parse_record(gzip.decompress(f.read(r.length)))
                        whole = x["warc-type"] == "response"
                        refers = None if whole else int(x["warc-refers-to"].strip("<>").removeprefix(_RECORD))
                        out.append((int(x["warc-record-id"].strip("<>").removeprefix(_RECORD)), x["payload_bytes"],
                                    digest32(x["payload"]) if whole else x["warc-payload-digest"].removeprefix("sha1:"),
                                    x["warc-type"], refers, x["payload"].decode() if whole else None))
            columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
            yield pd.DataFrame(out, columns=columns).astype({"refers_to": "Int64"})

    size = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    stretches = index.select("file", "start", "length").repartition(
        size // READ_BYTES + 1, "file", F.floor(F.col("start") / READ_BYTES)).sortWithinPartitions("file", "start")
    return stretches.mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")
