"""JSON trees, dense numbering, arrival-order dedup and connected components,
each against a brute-force or round-trip answer."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tunestar.operators import dense_ids, keep_first, keep_last
from tunestar.operators.components import min_label_components
from tunestar.sources.json_tree import count_json_files, read_log_tree, read_song_tree


def _write_song_tree(root, rows):
    paths = []
    for i, (line, sid, title, dur, year, aid, name, loc, lat, lon) in enumerate(rows):
        d = os.path.join(root, "song_data", "A", chr(65 + i // 2), "C")
        os.makedirs(d, exist_ok=True)
        rec = {
            "num_songs": 1, "artist_id": aid, "artist_latitude": lat, "artist_longitude": lon,
            "artist_location": loc, "artist_name": name, "song_id": sid, "title": title,
            "duration": dur, "year": year,
        }
        p = os.path.join(d, f"TR{i:04d}.json")
        with open(p, "w") as f:
            f.write(json.dumps(rec) + "\n")
        paths.append(p)
    with open(os.path.join(root, "song_data", "README.txt"), "w") as f:
        f.write("not a record\n")
    return paths


def test_song_tree_reads_every_json_file(spark, scratch):
    _write_song_tree(scratch, fx.SONG_ROWS)
    root = os.path.join(scratch, "song_data")
    df = read_song_tree(spark, root)
    assert count_json_files(spark, root) == 5
    got = sorted((r.src_file, r.src_line, r.song_id, r.title) for r in df.collect())
    assert [g[1] for g in got] == [1] * 5
    assert all(g[0].startswith("song_data/A/") and g[0].endswith(".json") for g in got)
    assert sorted((g[2], g[3]) for g in got) == sorted((r[1], r[2]) for r in fx.SONG_ROWS)


def test_log_lines_are_numbered_exactly_across_splits(spark, scratch):
    root = os.path.join(scratch, "log_data", "2018", "11")
    os.makedirs(root)
    n = 400
    with open(os.path.join(root, "2018-11-01-events.json"), "w") as f:
        for i in range(n):
            if i == 10:
                f.write("\n")  # a blank line still counts as a line
            f.write(json.dumps({"page": "NextSong", "ts": 1000 + i, "userId": str(i), "sessionId": 1}) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_log_tree(spark, os.path.join(scratch, "log_data"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # a later read is cut elsewhere
        got = sorted((r.src_line, r.ts) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(i + 1 if i < 10 else i + 2, 1000 + i) for i in range(n)]
    assert got == want


def test_malformed_line_fails_the_read(spark, scratch):
    root = os.path.join(scratch, "log_data")
    os.makedirs(root)
    with open(os.path.join(root, "bad.json"), "w") as f:
        f.write('{"page": "NextSong", "ts": 1}\n{"page": oops\n')
    with pytest.raises(Exception):
        read_log_tree(spark, root).collect()


def test_dense_ids_are_one_to_n_from_any_partitioning(spark):
    df = spark.range(0, 5000, numPartitions=13).withColumn("x", F.col("id") % 7)
    ids = sorted(r.songplay_id for r in dense_ids(df, "songplay_id").collect())
    assert ids == list(range(1, 5001))
    shifted = sorted(r.k for r in dense_ids(df.limit(10), "k", start=101).collect())
    assert shifted == list(range(101, 111))


def test_keep_last_and_first_follow_arrival_order(spark):
    rnd = random.Random(7)
    rows = []
    for line in range(1, 2001):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(1, 50)}"
        rows.append((f"f{rnd.randint(0, 9)}", line, key, rnd.random()))
    df = spark.createDataFrame(rows, "src_file string, src_line int, key string, v double").repartition(8)
    last = {r.key: (r.src_file, r.src_line) for r in keep_last(df, ["key"]).collect()}
    first = {r.key: (r.src_file, r.src_line) for r in keep_first(df, ["key"]).collect()}
    for key in {r[2] for r in rows}:
        positions = sorted((f, l) for f, l, k, _ in rows if k == key)
        assert last[key] == positions[-1]
        assert first[key] == positions[0]


def _brute_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for m, g in links:
        by_group.setdefault(g, []).append(m)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comps.values() for n in c}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"A{i:03d}" for i in range(120)]
    links = [(rnd.choice(nodes), f"name{rnd.randint(0, 70)}") for _ in range(150)]
    members = spark.createDataFrame([(n,) for n in nodes], "artist_id string")
    edges = spark.createDataFrame(links, "artist_id string, artist_name string")
    got = {r.artist_id: r.label for r in min_label_components(members, edges, "artist_id", "artist_name").collect()}
    assert got == _brute_components(nodes, links)


def _write_log_tree(root, rows):
    d = os.path.join(root, "log_data", "2018", "11")
    os.makedirs(d, exist_ok=True)
    keys = ["ts", "page", "userId", "firstName", "lastName", "gender", "level", "song", "artist", "length"]
    with open(os.path.join(d, "2018-11-01-events.json"), "w") as f:
        for line, ts, page, uid, first, last, gender, level, song, artist, length in rows:
            rec = dict(zip(keys, [ts, page, uid, first, last, gender, level, song, artist, length]))
            rec.update({"location": "X", "sessionId": 1, "userAgent": "ua", "itemInSession": line - 1,
                        "auth": "Logged In" if uid else "Logged Out", "method": "PUT", "status": 200})
            f.write(json.dumps(rec) + "\n")


def test_rebuild_from_json_trees_equals_rebuild_from_tables(spark, scratch):
    import uuid

    from tunestar import jobs
    from tunestar.plans import warehouse
    from tunestar.plans.warehouse import Warehouse
    from tunestar.sources import RawSources

    _write_song_tree(scratch, fx.SONG_ROWS)
    _write_log_tree(scratch, fx.EVENT_ROWS)
    ns = f"j_{uuid.uuid4().hex[:8]}"
    from_json = jobs.run_etl_from_json(spark, scratch, ns, f"{scratch}/{ns}.db")
    got = dict((r.table_name, r.row_count) for r in from_json.collect())
    ns2 = f"t_{uuid.uuid4().hex[:8]}"
    wh = Warehouse(spark, ns2, f"{scratch}/{ns2}.db")
    want = dict((r.table_name, r.row_count) for r in warehouse.run_etl(wh, RawSources(fx.song_records(spark), fx.log_events(spark))).collect())
    assert got == want
    users = sorted((r.user_id, r.level) for r in spark.table(f"`{ns}`.`users`").collect())
    assert users == [(1, "paid"), (2, "free")]


def test_dense_ids_do_not_depend_on_how_files_are_read(spark):
    from tunestar.operators import dense_ids

    numbered = dense_ids(spark.range(0, 5000, 1, 7).select(F.col("id").alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("t")), "n")
    once = {r.v: r.n for r in numbered.collect()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        again = {r.v: r.n for r in numbered.select("*").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert once == again and sorted(once.values()) == list(range(1, 5001))
