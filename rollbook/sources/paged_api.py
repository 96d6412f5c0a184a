"""A Spark data source reading a paged records API in parallel.

The API answers ``GET {url}/{endpoint}?limit=L&offset=O[&filter=value...]``
with the envelope ``{"total", "limit", "offset", "data": [records]}``. The
driver asks for the first page only to learn ``total``, then plans the page
offsets 0, L, 2L, ... up to the first short page and hands groups of them to
tasks, which fetch their pages in parallel. A page reporting another total
than the first means the source changed mid-read, and the read fails rather
than mixing two versions; so does a page with fewer or more records than its
offset and the total imply. Equality filters travel as request parameters
(``option("filter.course_id", "X")``), as the API's own clients send them.

Usage::

    spark.dataSource.register(PagedRecordsSource)
    df = (spark.read.format("paged_records").schema(schema)
          .option("url", "https://sis.example/api").option("endpoint", "gradebook").load())

With ``option("parameters", "course_id,teacher")``, which names the columns that the API
takes as filters, equalities of a DataFrame's own ``filter`` travel as well.
``read_records`` sets this up.

Executors import this module, so the package must be installed where they run.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, InputPartition
from pyspark.sql.types import BooleanType, DoubleType, FloatType, IntegerType, LongType, StringType, StructType

DEFAULT_PAGE_SIZE = 500


@dataclass
class PageRange(InputPartition):
    offsets: list
    total: int


def request_url(url: str, endpoint: str, limit: int, offset: int, filters: dict) -> str:
    params = {k: v for k, v in filters.items() if v not in (None, "", "0")}
    params.update({"limit": str(limit), "offset": str(offset)})
    query = urllib.parse.urlencode(sorted(params.items()))
    return f"{url.rstrip('/')}/{endpoint}?{query}"


def fetch_page(url: str, timeout: float) -> dict:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return json.loads(response.read().decode("utf-8"))


def _converter(dtype):
    if isinstance(dtype, (DoubleType, FloatType)):
        return lambda v: None if v is None else float(v)
    if isinstance(dtype, (LongType, IntegerType)):
        return lambda v: None if v is None else int(v)
    if isinstance(dtype, BooleanType):
        return lambda v: None if v is None else bool(v)
    if isinstance(dtype, StringType):
        return lambda v: None if v is None else str(v)
    return lambda v: v


class PagedRecordsReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        # Spark hands option names over in lower case.
        options = {k.lower(): v for k, v in options.items()}
        self.schema = schema
        self.url = options["url"]
        self.endpoint = options["endpoint"]
        self.page_size = int(options.get("pagesize", DEFAULT_PAGE_SIZE))
        self.timeout = float(options.get("timeout", 30))
        self.pages_per_task = int(options.get("pagespertask", 8))
        self.filters = {k[len("filter."):]: v for k, v in options.items() if k.startswith("filter.")}

    def _page(self, offset: int) -> dict:
        return fetch_page(request_url(self.url, self.endpoint, self.page_size, offset, self.filters), self.timeout)

    def partitions(self):
        total = int(self._page(0)["total"])
        # Offsets up to and including the first short page, which may be empty.
        offsets = list(range(0, total // self.page_size * self.page_size + 1, self.page_size))
        step = self.pages_per_task
        return [PageRange(offsets[i:i + step], total) for i in range(0, len(offsets), step)]

    def read(self, partition: PageRange):
        converters = [(f.name, _converter(f.dataType)) for f in self.schema.fields]
        for offset in partition.offsets:
            page = self._page(offset)
            if int(page["total"]) != partition.total:
                raise RuntimeError(
                    f"{self.endpoint}: total changed from {partition.total} to {page['total']} while reading"
                )
            expected = min(self.page_size, partition.total - offset)
            if len(page["data"]) != expected:
                raise RuntimeError(
                    f"{self.endpoint}: the page at offset {offset} has {len(page['data'])} records instead of {expected}"
                )
            for record in page["data"]:
                yield tuple(convert(record.get(name)) for name, convert in converters)


class FilteringReader(PagedRecordsReader):
    """Sends the query's own equality filters on ``parameters`` with every request."""

    def __init__(self, schema: StructType, options: dict):
        super().__init__(schema, options)
        self.parameters = {p.strip() for p in options["parameters"].split(",")}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Yields the filters that Spark has to apply itself. The API takes 0 and ''
        for no filter, so these are among them."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo) and len(f.attribute) == 1 else None
            plain = isinstance(f, EqualTo) and isinstance(f.value, (str, int)) and f.value not in (0, "", "0")
            if name in self.parameters and plain and self.filters.get(name, str(f.value)) == str(f.value):
                self.filters[name] = str(f.value)
            else:
                yield f


class PagedRecordsSource(DataSource):
    """``spark.read.format("paged_records")``; the schema must be given."""

    @classmethod
    def name(cls) -> str:
        return "paged_records"

    def schema(self):
        raise ValueError("paged_records needs a declared schema: spark.read.format(...).schema(schema)")

    def reader(self, schema: StructType) -> PagedRecordsReader:
        options = {k.lower(): v for k, v in self.options.items()}
        return (FilteringReader if options.get("parameters") else PagedRecordsReader)(schema, options)


def read_records(
    spark: SparkSession, url: str, endpoint: str, schema: StructType, parameters: Sequence[str] = (), **options: object
) -> DataFrame:
    """The records of ``endpoint``; equality filters on ``parameters`` are sent with the
    requests. Registers the source and lets the session push filters into it."""
    spark.dataSource.register(PagedRecordsSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("paged_records").schema(schema).option("url", url).option("endpoint", endpoint)
    return reader.options(parameters=",".join(parameters), **options).load()
