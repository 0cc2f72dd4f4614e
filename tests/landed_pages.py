"""The paged API source with answers read from files instead of a server."""

import glob
import json
import sys

from pyspark import cloudpickle

from tenderlake.sources import api_source


class FileFetcher(api_source.PagedApiReader.fetcher):
    """Answers from ``root``: a folder with ``scan_id=<id>/page=<n>/`` holding JSON
    lines of ``status``, ``body`` and ``transport_error``, one per attempt."""

    def __init__(self, options):
        super().__init__(options)
        self.root = options["root"]

    def attempt(self, scan, page, attempt):
        files = sorted(glob.glob(f"{self.root}/scan_id={scan.scan_id}/page={page}/*.json"))
        lines = [json.loads(x) for f in files for x in open(f, encoding="utf-8") if x.strip()]
        if not lines:
            return None, None, "no response landed for this page", False
        got = lines[min(attempt, len(lines)) - 1]
        return got.get("status"), got.get("body"), got.get("transport_error"), False


class FileReader(api_source.PagedApiReader):
    fetcher = FileFetcher


class FileSource(api_source.PagedApiSource):
    @classmethod
    def name(cls):
        return "landed_pages"

    def reader(self, schema):
        return FileReader(self.options)


def register(spark):
    api_source.register(spark)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FileSource)
