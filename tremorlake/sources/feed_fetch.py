"""Fetch a feed run on the executors with a Python data source.

One input partition per one-day slice: each task requests its slice page by
page (``offset`` / ``limit``) from a URL template, retries failed attempts,
and emits every attempt as a logged response row with the schema of the
fetch log (``doc_id, slice_start, page_offset, fetched_at, http_status,
body``).  Slices are half-open ``[day, day + 1)`` except the last, which is
closed, so an event at midnight is fetched once.  ``file:`` URLs work offline.

Usage::

    spark.dataSource.register(FeedFetchSource)
    docs = (spark.read.format("quake_feed")
            .option("url", "https://host/query?format=geojson&starttime={start}&endtime={end}"
                           "&offset={offset}&limit={limit}")
            .option("start", "2024-03-17").option("days", "15").load())
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = ("doc_id BIGINT, slice_start TIMESTAMP_NTZ, page_offset INT, fetched_at TIMESTAMP_NTZ, "
                "http_status INT, body STRING")


class SlicePartition(InputPartition):
    def __init__(self, index: int, start: str, end: str, last: bool):
        super().__init__(index)
        self.slice_index, self.start, self.end, self.last = index, start, end, last


def _fetch(url: str, timeout: float) -> tuple[int, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", 200) or 200, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", "replace") if err.fp else None
        return err.code, body
    except (urllib.error.URLError, OSError):
        return 599, None


def _feature_count(body: str | None) -> int | None:
    try:
        return len(json.loads(body).get("features") or [])
    except (TypeError, ValueError, AttributeError):
        return None


class FeedFetchReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.start = _dt.date.fromisoformat(options["start"])
        self.days = int(options.get("days", "15"))
        self.limit = int(options.get("limit", "20000"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff_seconds", "300"))
        self.timeout = float(options.get("timeout_seconds", "60"))

    def partitions(self):
        out = []
        for i in range(self.days):
            lo = _dt.datetime.combine(self.start + _dt.timedelta(days=i), _dt.time())
            last = i == self.days - 1
            hi = lo + _dt.timedelta(days=1)
            out.append(SlicePartition(i, lo.isoformat(), hi.isoformat(), last))
        return out

    def read(self, partition: SlicePartition):
        start = _dt.datetime.fromisoformat(partition.start)
        end = _dt.datetime.fromisoformat(partition.end)
        # Half-open slices: stop 1 ms before the next slice, except the last.
        end_param = end if partition.last else end - _dt.timedelta(milliseconds=1)
        attempt_id = partition.slice_index * 1_000_000
        offset = 0
        while True:
            url = self.url.format(start=start.isoformat(timespec="milliseconds"),
                                  end=end_param.isoformat(timespec="milliseconds"),
                                  offset=offset + 1, limit=self.limit)
            for attempt in range(self.retries + 1):
                status, body = _fetch(url, self.timeout)
                attempt_id += 1
                yield (attempt_id, start, offset, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), status, body)
                count = _feature_count(body) if status == 200 else None
                if count is not None:
                    break
                if attempt < self.retries:
                    time.sleep(self.backoff)
            else:
                raise RuntimeError(f"slice {start:%Y-%m-%d} page {offset} failed after {self.retries + 1} attempts")
            if count < self.limit:
                return
            offset += self.limit


class FeedFetchSource(DataSource):
    """``spark.read.format("quake_feed")``: the fetch log of one feed run."""

    @classmethod
    def name(cls) -> str:
        return "quake_feed"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> FeedFetchReader:
        return FeedFetchReader(dict(self.options))
