"""The paged records source, served from response files named after their
requests; ``urllib`` opens ``file://`` URLs, so no server is involved."""

import json
import os
import tempfile

import pytest

from rollbook.sources.paged_api import PagedRecordsSource, read_records, request_url
from rollbook.sources.tables import read_table


def render_pages(folder, endpoint, records, page_size, filters=None, total_override=None):
    """Write the responses an API would give, one file per request."""
    filters = filters or {}
    matches = [r for r in records if all(str(r.get(k)) == v for k, v in filters.items())]
    total = len(matches)
    for offset in range(0, total // page_size * page_size + 1, page_size):
        url = request_url("file://" + folder, endpoint, page_size, offset, filters)
        path = urllib_path(url)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        reported = total if total_override is None or offset == 0 else total_override
        body = {"total": reported, "limit": page_size, "offset": offset, "data": matches[offset:offset + page_size]}
        with open(path, "w") as f:
            json.dump(body, f)
    return matches


def urllib_path(url):
    return url[len("file://"):]


@pytest.fixture(scope="module")
def gradebook(spark, small_folder):
    df = read_table(spark, small_folder, "gradebook")
    records = [json.loads(s) for s in df.toJSON().collect()]
    return df.schema, records


@pytest.mark.parametrize("rows,page_size", [(None, 100), (200, 50)])
def test_reads_every_record_once(spark, gradebook, rows, page_size):
    schema, records = gradebook
    records = records if rows is None else records[:rows]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    render_pages(folder, "gradebook", records, page_size)
    spark.dataSource.register(PagedRecordsSource)
    df = (spark.read.format("paged_records").schema(schema).option("url", "file://" + folder)
          .option("endpoint", "gradebook").option("pageSize", str(page_size)).option("pagesPerTask", "3").load())
    got = sorted(json.dumps(r.asDict(), sort_keys=True, default=str) for r in df.collect())
    want = sorted(json.dumps({f.name: rec.get(f.name) for f in schema.fields}, sort_keys=True, default=str) for rec in records)
    assert len(got) == len(records)
    assert [json.loads(g)["student_id"] for g in got] == [json.loads(w)["student_id"] for w in want]


def test_filters_are_sent_with_the_request(spark, gradebook):
    schema, records = gradebook
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    matches = render_pages(folder, "gradebook", records, 100, {"course_id": "VRT-MATH-9"})
    spark.dataSource.register(PagedRecordsSource)
    df = (spark.read.format("paged_records").schema(schema).option("url", "file://" + folder)
          .option("endpoint", "gradebook").option("pageSize", "100").option("filter.course_id", "VRT-MATH-9").load())
    assert df.count() == len(matches) > 0
    assert {r.course_id for r in df.select("course_id").collect()} == {"VRT-MATH-9"}


def test_page_without_some_of_its_records_fails_the_read(spark, gradebook):
    schema, records = gradebook
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    render_pages(folder, "gradebook", records[:250], 100)
    path = urllib_path(request_url("file://" + folder, "gradebook", 100, 100, {}))
    with open(path) as f:
        page = json.load(f)
    page["data"].pop()
    with open(path, "w") as f:
        json.dump(page, f)
    spark.dataSource.register(PagedRecordsSource)
    df = (spark.read.format("paged_records").schema(schema).option("url", "file://" + folder)
          .option("endpoint", "gradebook").option("pageSize", "100").load())
    with pytest.raises(Exception, match="99 records instead of 100"):
        df.collect()


def test_changed_total_fails_the_read(spark, gradebook):
    schema, records = gradebook
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    render_pages(folder, "gradebook", records[:250], 100, total_override=251)
    spark.dataSource.register(PagedRecordsSource)
    df = (spark.read.format("paged_records").schema(schema).option("url", "file://" + folder)
          .option("endpoint", "gradebook").option("pageSize", "100").load())
    with pytest.raises(Exception, match="total changed"):
        df.collect()


def test_equality_filters_of_the_query_are_sent(spark, gradebook):
    schema, records = gradebook
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Only requests with the course's name have a response.
    matches = render_pages(folder, "gradebook", records, 100, {"course_id": "VRT-MATH-9"})
    rows = []
    for pages_per_task in (1, 3, 50):
        df = read_records(spark, "file://" + folder, "gradebook", schema, ["course_id", "teacher"], pageSize=100, pagesPerTask=pages_per_task)
        chosen = df.filter("course_id = 'VRT-MATH-9' and section_id = 'SEC-01'")
        rows.append(sorted(map(str, chosen.collect())))
    assert rows[0] == rows[1] == rows[2]
    assert len(rows[0]) == sum(r["section_id"] == "SEC-01" for r in matches) > 0


def test_values_that_the_api_ignores_are_filtered_by_spark(spark, gradebook):
    schema, records = gradebook
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    render_pages(folder, "gradebook", records[:250], 100)
    df = read_records(spark, "file://" + folder, "gradebook", schema, ["student_id", "teacher"], pageSize=100)
    assert df.filter("student_id = 0").count() == 0
    assert df.filter("teacher = ''").count() == 0
