"""Neighbour search against brute force, and archives through a full round trip."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import nearest, web_archive


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.standard_normal(24).tolist() for i in range(600)}
    vectors |= {i: vectors[3] for i in range(600, 640)}
    odd = [(700, None), (701, [0.0] * 24), (702, [float("nan")] * 24), (703, [None] * 24), (704, [1.0]), (705, []), (706, [float("inf")] * 24)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = nearest.nearest(frame, F.col("vec_id") % 50 == 0).collect()
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    assert {r.query_id for r in rows} == {i for i in vectors if i % 50 == 0}
    for query in {r.query_id for r in rows}:
        far = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        expected = ids[np.lexsort((ids, far))[:10]].tolist()
        assert [r.vec_id for r in sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])] == expected


def test_nearest_without_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert nearest.nearest(frame, F.lit(True)).count() == 0


def arc_of(version, payloads):
    """An ARC archive made up for the test."""
    block = f"{version} 0 Test\nfields\n"
    lines = [f"filedesc://t.arc 0.0.0.0 20000101000000 text/plain {len(block)}\n{block}"]
    for i, payload in enumerate(payloads):
        body = f"HTTP/1.0 200 OK\r\nContent-Length: {len(payload.encode())}\r\n\r\n{payload}"
        more = "200 - - 0 t.arc " if version == 2 else ""
        lines.append(f"http://t.example/{i} 192.0.2.1 2000010100000{i} text/html {more}{len(body.encode())}\n{body}")
    return lines


@pytest.mark.parametrize("version", [1, 2])
def test_archive_round_trip(spark, scratch, version):
    long = "é line\r\n\r\nWARC/1.1\n" * 20
    payloads = ["", "short", long, "short", long, "\n\n", "x" * 70_000]
    arc = spark.createDataFrame([(line,) for line in arc_of(version, payloads)], "value string").coalesce(1)
    web_archive.write_archive(arc, f"{scratch}/arc")
    records = web_archive.read_arc(spark, f"{scratch}/arc")
    number = F.regexp_extract("url", r"(\d+)$", 1).cast("long")
    web_archive.write_archive(web_archive.arc_to_warc(records, number), f"{scratch}/warc")
    stored = web_archive.read_warc(spark, f"{scratch}/warc")
    found = {int(r.url.rsplit("/")[-1]): r for r in web_archive.captures(stored).collect()}
    assert [found[i].payload_bytes for i in range(7)] == [len(p.encode()) for p in payloads]
    assert [found[i].record_type for i in range(7)] == ["response"] * 4 + ["revisit"] + ["response"] * 2
    assert found[4].refers_to == found[2].record and found[4].digest == found[2].digest
    assert {bytes(r.body).decode() for r in stored.where("headers['warc-type'] = 'response'").collect()} == set(payloads)


def test_cut_archive_is_an_error(spark, scratch):
    lines = arc_of(1, ["whole", "cut"])
    arc = spark.createDataFrame([(line,) for line in [*lines[:2], lines[2][:-40]]], "value string").coalesce(1)
    web_archive.write_archive(arc, f"{scratch}/arc")
    with pytest.raises(Exception, match="before its record does"):
        web_archive.read_arc(spark, f"{scratch}/arc").count()
