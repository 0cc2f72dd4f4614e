"""Read the paginated publications API as a Spark data source.

``spark.read.format("procurement_pages")`` fetches one or more scans (a
date window plus optional state and method filters) and returns every HTTP
attempt as a row shaped like the landed ``api_responses`` table, so the page
decoding, page walk and normalization jobs apply unchanged. Land the result
once and read it from there: every action on the source calls the API again.

Planning fetches page 1 of each scan (concurrently, on the driver), since its
declared page total decides how the scan is divided. Tasks fetch the other pages
in ranges and land all attempts, those at page 1 included; no page is asked for
twice, so what was planned and what is landed agree. The driver holds one page of
each scan, compressed. Pages past a stop that only later pages reveal (an empty or
failed page) may be fetched too; the page walk ignores them. Without a known
total one task fetches the rest of a scan, stopping at the first empty or
failed page. Each page is tried up to ``max_retries`` times in all, waiting
``2 x attempt`` seconds after a timeout and ``attempt`` seconds after any
other failure (scaled by ``backoff_unit``).

Options: ``scans`` (a JSON list of objects with ``scan_id``, ``date_initial``,
``date_final``, ``uf``, ``modality_code``, ``page_size``, ``max_pages``,
``max_retries``), or the same keys as single options for one scan;
``base_url``; ``timeout`` (seconds, default 30); ``pages_per_task``
(default 20); ``backoff_unit`` (default 1.0); ``run_date`` (``YYYY-MM-DD``,
default today, for missing date bounds).
"""

from __future__ import annotations

import datetime as dt
import json
import pickle
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import zlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tenderlake.operators import filters
from tenderlake.operators.filters import normalize_modality_arg, normalize_state_arg, parse_date_bound

SCHEMA = ("scan_id string, page int, attempt int, status int, url string, body string, "
          "transport_error string, fetched_at timestamp_ntz")
ENDPOINT = "/v1/contratacoes/publicacao"
DEFAULT_PAGE_SIZE = 10


@dataclass
class Scan:
    scan_id: str
    params: dict
    max_pages: int | None
    max_retries: int


@dataclass
class PageRange(InputPartition):
    """Pages for a task to fetch; without ``last``, until the scan stops. ``fetched``
    are the attempts that planning made, to be landed by this task."""

    scan: Scan
    first: int
    last: int | None
    fetched: bytes = b""


def _scan_from(options: dict, run_date: dt.date) -> Scan:
    page_size = int(options.get("page_size") or DEFAULT_PAGE_SIZE)
    max_retries = int(options.get("max_retries") or 1)
    max_pages = options.get("max_pages")
    if not 1 <= page_size <= 50 or not 1 <= max_retries <= 10 or (max_pages is not None and int(max_pages) < 1):
        raise ValueError(f"invalid scan settings: {options}")
    params = {
        "tamanhoPagina": page_size,
        "dataInicial": parse_date_bound(options.get("date_initial"), run_date).strftime("%Y%m%d"),
        "dataFinal": parse_date_bound(options.get("date_final"), run_date).strftime("%Y%m%d"),
    }
    uf = normalize_state_arg(options.get("uf"))
    if uf:
        params["uf"] = uf
    code = normalize_modality_arg(options.get("modality_code"))
    if code is not None:
        params["codigoModalidadeContratacao"] = code
    return Scan(str(options.get("scan_id") or "scan"), params,
                int(max_pages) if max_pages is not None else None, max_retries)


class _Fetcher:
    """Fetches pages over HTTP, one attempt at a time."""

    def __init__(self, options: dict):
        self.base_url = str(options.get("base_url", "")).rstrip("/")
        self.timeout = float(options.get("timeout", 30))
        self.backoff_unit = float(options.get("backoff_unit", 1.0))

    def url(self, scan: Scan, page: int) -> str:
        query = urllib.parse.urlencode({"pagina": page, **scan.params})
        return f"{self.base_url}{ENDPOINT}?{query}"

    def attempt(self, scan: Scan, page: int, attempt: int) -> tuple[int | None, str | None, str | None, bool]:
        """``(status, body, transport_error, timed_out)`` of one attempt."""
        try:
            req = urllib.request.Request(self.url(scan, page), headers={"Accept": "application/json"})
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None, False
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), None, False
        except TimeoutError as exc:
            return None, None, f"timeout: {exc}", True
        except (urllib.error.URLError, OSError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}", False

    def page(self, scan: Scan, page: int) -> tuple[list[tuple], object]:
        """All attempts at one page as rows, and the decoded body of the last
        (``None`` when the page failed, ``[]`` for no content)."""
        rows = []
        for attempt in range(1, scan.max_retries + 1):
            status, body, error, timed_out = self.attempt(scan, page, attempt)
            rows.append((scan.scan_id, page, attempt, status, self.url(scan, page), body, error,
                         dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            if status == 204:
                return rows, []
            if status is not None and status < 400:
                try:
                    payload = json.loads(body or "")
                except ValueError:
                    payload = None
                if isinstance(payload, (dict, list)):
                    return rows, payload
            if attempt < scan.max_retries:
                time.sleep((2 * attempt if timed_out else attempt) * self.backoff_unit)
        return rows, None


def _declared_total(payload) -> int | None:
    if isinstance(payload, list):
        return None
    if not isinstance(payload, dict):
        return None
    raw = payload.get("totalPaginas") or payload.get("totalPages")
    try:
        return int(raw) if raw is not None else None
    except (TypeError, ValueError):
        return None


def _stops(page: int, payload, total: int | None, cap: int | None) -> bool:
    """Whether the walk ends after ``page`` with this decoded payload."""
    if payload is None or (cap is not None and page >= cap):
        return True
    if isinstance(payload, list):
        return page == 1 or not payload
    if not isinstance(payload, dict):
        return True
    data = payload.get("data", [])
    if not isinstance(data, list) or not data:
        return True
    return total is not None and page >= max(total, 1)


class PagedApiReader(DataSourceReader):
    fetcher = _Fetcher

    def __init__(self, options: dict):
        self.options = dict(options)
        run_date = dt.date.fromisoformat(self.options["run_date"]) if self.options.get("run_date") else dt.date.today()
        specs = json.loads(self.options["scans"]) if self.options.get("scans") else [self.options]
        self.scans = [_scan_from(s, run_date) for s in specs]
        self.pages_per_task = int(self.options.get("pages_per_task", 20))

    def partitions(self):
        fetcher = self.fetcher(self.options)

        def plan(scan):
            rows, payload = fetcher.page(scan, 1)
            fetched, total = zlib.compress(pickle.dumps(rows)), _declared_total(payload)
            if _stops(1, payload, total, scan.max_pages):
                return [PageRange(scan, 2, 1, fetched)]
            if total is None:
                return [PageRange(scan, 2, None, fetched)]
            last = total if scan.max_pages is None else min(total, scan.max_pages)
            ranges = [PageRange(scan, first, min(first + self.pages_per_task - 1, last)) for first in range(2, last + 1, self.pages_per_task)]
            ranges[0].fetched = fetched
            return ranges

        with ThreadPoolExecutor(max_workers=min(16, max(1, len(self.scans)))) as pool:
            return [part for parts in pool.map(plan, self.scans) for part in parts]

    def read(self, partition: PageRange):
        fetcher = self.fetcher(self.options)
        scan = partition.scan
        if partition.fetched:
            yield from pickle.loads(zlib.decompress(partition.fetched))
        for page in count(partition.first) if partition.last is None else range(partition.first, partition.last + 1):
            rows, payload = fetcher.page(scan, page)
            yield from rows
            if partition.last is None and _stops(page, payload, None, scan.max_pages):
                return


class PagedApiSource(DataSource):
    """``spark.read.format("procurement_pages")``: see the module doc."""

    @classmethod
    def name(cls) -> str:
        return "procurement_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options)


def register(spark) -> None:
    """Make ``procurement_pages`` available to ``spark.read.format``. The source is
    sent to the workers by value, so they need not have this package."""
    for module in (sys.modules[__name__], filters):
        cloudpickle.register_pickle_by_value(module)
    spark.dataSource.register(PagedApiSource)
