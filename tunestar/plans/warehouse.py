"""The warehouse: the five star tables in one catalog namespace.

Loads are grouped by source, as the star is fed: the *catalog group*
(``songs``, ``artists``) and the *log group* (``time``, ``users``,
``songplays``). A load writes the rows of all its tables where no reader sees them,
checks what was written (keys, NOT NULL, types), and then shows all of it in one
catalog step, or none (see :mod:`tunestar.plans.versions`). Whoever reads the
tables while a load runs, fails or is stopped finds them as they were.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import count_unmatched_rows
from tunestar.operators.staging import Stage
from tunestar.plans import merges, quality, star
from tunestar.plans.build import StarBuild
from tunestar.plans.versions import Published, VersionedTables
from tunestar.schemas import ARRIVAL_ORDER, LOADED_LINES, STAR_TABLES
from tunestar.sources import RawSources

log = logging.getLogger("tunestar")

#: Users are stored in this many groups, by a hash of their id; a merge rewrites only groups it changes.
USER_GROUPS = 16


class ValidationFailed(Exception):
    """A load group failed its checks; ``failures`` lists them."""

    def __init__(self, group: str, failures: list[tuple[str, str, str, int]]):
        self.group = group
        self.failures = failures
        lines = ", ".join(f"{t}.{c} {r}: {n}" for t, c, r, n in failures)
        super().__init__(f"{group} group not written: {lines}")


def _user_group(user_id: str = "user_id") -> F.Column:
    return F.pmod(F.xxhash64(user_id), F.lit(USER_GROUPS))


class Warehouse:
    """The star tables of ``namespace`` in the session catalog."""

    def __init__(self, spark: SparkSession, namespace: str = "music", location: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.versions = VersionedTables(spark, namespace, STAR_TABLES, {"loaded_lines": LOADED_LINES}, location)

    # ------------------------------------------------------------ catalog

    def reset(self, everything: bool = False) -> None:
        """Leave the namespace with the five star tables empty and typed.

        Other tables in the namespace stay, unless ``everything`` is asked for.
        """
        self.versions.drop(everything)
        self.versions.create()

    def drop_tables(self) -> None:
        self.versions.drop()

    def create_tables(self) -> None:
        self.versions.create()

    def list_tables(self) -> DataFrame:
        """Tables of the namespace (temporary views excluded), lower case."""
        shown = self.spark.sql(f"SHOW TABLES IN `{self.namespace}`")
        return shown.where(~F.col("isTemporary")).select(F.lower("tableName").alias("table_name"))

    def describe(self) -> DataFrame:
        """One row per column of every table in the namespace, with the table's row count."""
        columns, tables = [], [r.table_name for r in self.list_tables().collect()]
        for t in tables:
            columns += [(t, k, f.name, f.dataType.simpleString()) for k, f in enumerate(self.table(t).schema.fields, 1)]
        described = self.spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string")
        return described.join(self.row_counts(tables), "table_name")

    def table(self, name: str) -> DataFrame:
        """A stored table as it is now; later loads do not change what this reads."""
        return self.spark.table(f"`{self.namespace}`.`{name}`")

    def row_counts(self, tables) -> DataFrame:
        parts = [self.table(t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ------------------------------------------------------------- writes

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Add rows to the tables, in one step."""
        with Load(self) as load:
            for name, rows in tables.items():
                load.add(name, rows)
            load.publish()

    def overwrite(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the contents of the tables, in one step."""
        with Load(self) as load:
            for name, rows in tables.items():
                load.replace(name, rows)
            load.publish()


class Load:
    """Changes to stored tables that readers see together once they are published.

    Used in a ``with`` block, at whose end everything not published is deleted.
    """

    def __init__(self, warehouse: Warehouse):
        self.versions = warehouse.versions
        self.before = self.versions.published()
        self.parts: Published = dict(self.before)
        self._written: list[tuple[str, str]] = []

    def _write(self, table: str, rows: DataFrame) -> list[str]:
        within = _user_group() if table == "users" else None
        if within is not None:
            rows = rows.repartition(within)  # one file per group
        name = self.versions.write(table, rows, within)
        self._written.append((table, name))
        return [name] if within is None else [f"{name}-{k}" for k in range(USER_GROUPS)]

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` beside the stored ones; return them as written."""
        new = self._write(table, rows)
        self.parts[table] = self.parts[table] + new
        return self.versions.read(table, new)

    def replace(self, table: str, rows: DataFrame) -> None:
        self.parts[table] = self._write(table, rows)

    def change_users(self, batch: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the groups of users that ``batch`` has rows of by their merge; leave all others."""
        groups = {str(r[0]) for r in batch.select(_user_group()).distinct().collect()}  # at most USER_GROUPS
        touched = lambda names: [n for n in names if n.rsplit("-")[1] in groups]
        old = touched(self.parts["users"])
        new = touched(self._write("users", merge(self.versions.read("users", old))))
        self.parts["users"] = [n for n in self.parts["users"] if n not in old] + new

    def table(self, name: str) -> DataFrame:
        """A table as it will be."""
        return self.versions.read(name, self.parts[name])

    def publish(self) -> None:
        self.versions.publish(self.parts)
        self._written.clear()

    def __enter__(self) -> "Load":
        return self

    def __exit__(self, *_) -> None:
        for table, name in self._written:
            self.versions.discard(table, name)


# ------------------------------------------------------------- group loads


def _group_checks(written: Mapping[str, DataFrame], type_rows: DataFrame | None) -> DataFrame:
    checks = quality.primary_key_checks(written).unionByName(quality.not_null_checks(written))
    return checks if type_rows is None else checks.unionByName(type_rows)


def _type_rows(written: Mapping[str, DataFrame], events: DataFrame) -> DataFrame:
    """Type checks as check rows: a wrong column type counts as one violation."""
    rows = quality.type_checks(written, events).where(F.col("table_name").isin(list(written)))
    mismatch = F.when(F.col("actual_type") != F.col("declared_type"), F.lit(1)).otherwise(F.lit(0))
    return rows.select(
        "table_name",
        "column_name",
        F.lit("type").alias("rule"),
        (F.col("violations") + mismatch).cast("long").alias("violations"),
    )


def _catalog_type_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns as built whose type is not the declared one."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for f in STAR_TABLES[name].fields:
            rows.append((name, f.name, "type", int(actual.get(f.name) != f.dataType.simpleString())))
    return spark.createDataFrame(rows, quality.CHECK_SCHEMA)


def write_group(warehouse: Warehouse, group: str, tables: Mapping[str, DataFrame], events: DataFrame | None = None) -> DataFrame:
    """Write, check and show one group; all tables or none.

    Returns ``(table_name, row_count)`` of the written tables, or raises
    :class:`ValidationFailed` (nothing changed) listing the failed checks.
    """
    with Load(warehouse) as load:
        for name, rows in tables.items():
            load.replace(name, rows)
        written = {name: load.table(name) for name in tables}
        types = _catalog_type_rows(tables) if events is None else _type_rows(written, events)
        failed = quality.failures(_group_checks(written, types))
        if failed:
            for t, c, r, n in failed:
                log.warning("validation failed: %s.%s %s violations=%d", t, c, r, n)
            raise ValidationFailed(group, failed)
        load.publish()
    return warehouse.row_counts(list(tables))


def catalog_tables(records: DataFrame) -> dict[str, DataFrame]:
    return {"songs": star.dim_songs(records), "artists": star.dim_artists(records)}


def log_tables(build: StarBuild, stage: Stage) -> dict[str, DataFrame]:
    return {"time": build.time, "users": _users_unchecked(build.events), "songplays": build.songplays(stage=stage)}


def _users_unchecked(events: DataFrame) -> DataFrame:
    """Users whose id converts; rows that do not are counted by the type
    check, which then stops the group before anything is written."""
    from tunestar.functions import user_id_from_text
    from tunestar.operators import keep_last
    from tunestar.schemas import ARRIVAL_ORDER, USERS

    rows = star.complete_user_rows(events).select(
        *ARRIVAL_ORDER,
        user_id_from_text("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).where(F.col("user_id").isNotNull())
    return keep_last(rows, ["user_id"]).select(*USERS.fieldNames())


def _empty_counts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "table_name string, row_count bigint")


def load_song_catalog(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Build, check and write ``songs`` and ``artists`` (both or neither).

    Returns their row counts, or no rows when the group failed its checks.
    """
    try:
        return write_group(warehouse, "catalog", catalog_tables(records))
    except ValidationFailed as e:
        log.warning("%s", e)
        return _empty_counts(warehouse.spark)


def load_activity_log(warehouse: Warehouse, records: DataFrame, events: DataFrame) -> DataFrame:
    """Build, check and write ``time``, ``users`` and ``songplays`` (all or
    none). The log is read once: all tables and checks use its staged fields."""
    stage = Stage(warehouse.spark, "log-load")
    try:
        return _load_log(warehouse, records, stage.put(star.load_fields(events), "log"), stage)
    finally:
        stage.drop()


def _load_log(warehouse: Warehouse, records: DataFrame, staged: DataFrame, stage: Stage) -> DataFrame:
    try:
        return write_group(warehouse, "log", log_tables(StarBuild(records, staged), stage), events=staged)
    except ValidationFailed as e:
        log.warning("%s", e)
        return _empty_counts(warehouse.spark)


def report_files(raw: RawSources) -> dict[str, int]:
    """Files found per source (distinct ``src_file``), logged for the run."""
    counts = {}
    for source, df in (("song_data", raw.records), ("log_data", raw.events)):
        n = df.agg(F.count_distinct("src_file").alias("n")).first()["n"]
        counts[source] = int(n)
        log.info("%d files found in %s", n, source)
    return counts


def run_etl(warehouse: Warehouse, raw: RawSources) -> DataFrame:
    """Rebuild the star from the raw inputs.

    Resets the namespace, then loads the catalog group and the log group; a
    failed catalog group does not stop the log group. Returns one row per
    table written with its stored row count.
    """
    warehouse.reset()
    stage = Stage(warehouse.spark, "log-load")
    try:
        staged = stage.put(star.load_fields(raw.events), "log")
        report_files(RawSources(raw.records, staged))
        catalog = load_song_catalog(warehouse, raw.records)
        return catalog.unionByName(_load_log(warehouse, raw.records, staged, stage))
    finally:
        stage.drop()


# ---------------------------------------------------------- incremental load


def incremental_load(warehouse: Warehouse, raw: RawSources) -> DataFrame:
    """Merge a new batch into the stored tables instead of rebuilding them.

    songs, artists and time get only their new keys appended; of the users, only
    groups with users of the batch are merged anew; facts are appended with ids
    after the stored maximum, in arrival order. The merged tables are checked whole
    (keys and NOT NULL) before any stored table changes; on a failure nothing
    changes. Returns ``(table_name, row_count)`` after the job.
    """
    stage = Stage(warehouse.spark, "merge")
    stored = {t: warehouse.table(t) for t in STAR_TABLES}
    try:
        with Load(warehouse) as load:
            events = stage.put(star.load_fields(raw.events), "log")
            load.add("songs", merges.new_songs(stored["songs"], raw.records))
            load.add("artists", merges.new_artists(stored["artists"], raw.records))
            load.add("time", merges.new_times(stored["time"], events))
            start = merges.next_ids_start(stored["songplays"])
            load.add("songplays", star.number_facts(StarBuild(raw.records, events).matches, start=start, stage=stage))
            load.change_users(merges.user_batch(events), lambda users: merges.upsert_users(users, events))
            failed = quality.failures(_group_checks({t: load.table(t) for t in STAR_TABLES}, None))
            for t, c, r, n in failed:
                log.warning("merge not applied: %s.%s %s violations=%d", t, c, r, n)
            if not failed:
                load.publish()
    finally:
        stage.drop()
    return warehouse.row_counts(list(STAR_TABLES))


def roll_back_load(warehouse: Warehouse, raw: RawSources) -> DataFrame:
    """Merge a batch, then return all five tables to their earlier state in one step.

    Returns per table the rows before, merged and restored, and how many rows of
    the restored and the original table differ.
    """
    tables = list(STAR_TABLES)
    earlier, original = warehouse.versions.published(), {t: warehouse.table(t) for t in tables}
    before = warehouse.row_counts(tables).withColumnRenamed("row_count", "rows_before")
    merged = incremental_load(warehouse, raw).withColumnRenamed("row_count", "rows_merged")
    warehouse.versions.publish(earlier)
    counts = before.join(merged, "table_name").join(
        warehouse.row_counts(tables).withColumnRenamed("row_count", "rows_restored"), "table_name")
    differing = [count_unmatched_rows(original[t], warehouse.table(t)).select(F.lit(t).alias("table_name"), F.col("unmatched").alias("rows_differing")) for t in tables]
    found = differing[0]
    for d in differing[1:]:
        found = found.unionByName(d)
    return counts.join(found, "table_name")


def load_delivery(warehouse: Warehouse, raw: RawSources) -> DataFrame:
    """Append the facts of log lines that no earlier delivery held; return the stored facts.

    A line is known by its file and number. Which lines are loaded is stored and
    shown together with their facts, so a delivery may be stopped or repeated at any
    point. New facts are numbered after the largest stored id, in arrival order.
    """
    stage = Stage(warehouse.spark, "delivery")
    try:
        with Load(warehouse) as load:
            lines = star.load_fields(raw.events).dropDuplicates(ARRIVAL_ORDER)
            new = stage.put(lines.join(load.table("loaded_lines"), list(ARRIVAL_ORDER), "left_anti"), "new")
            start = merges.next_ids_start(load.table("songplays"))
            load.add("songplays", star.number_facts(StarBuild(raw.records, new).matches, start=start, stage=stage))
            load.add("loaded_lines", new)
            load.publish()
    finally:
        stage.drop()
    return warehouse.table("songplays")


# ------------------------------------------------------------ merge writers


def append_new_rows(warehouse: Warehouse, table: str, new_rows: DataFrame) -> DataFrame:
    """Append rows, which may be computed from the table itself, and return the table."""
    warehouse.append({table: new_rows})
    return warehouse.table(table)


def append_by_position(
    warehouse: Warehouse, table: str, df: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """Append ``df`` to a stored table, binding its columns by position to
    ``columns`` (default: all of the table's columns, in order). Table columns
    not named get nulls; values are cast to the declared types."""
    schema = STAR_TABLES[table]
    names = columns or schema.fieldNames()
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns given for {len(names)} target columns")
    bound = df.toDF(*names)
    rows = bound.select(
        *[
            (F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    warehouse.append({table: rows})
    return warehouse.table(table)


def merge_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Merge the batch's users into the stored ones and return the table."""
    with Load(warehouse) as load:
        load.change_users(merges.user_batch(events), lambda users: merges.upsert_users(users, events))
        load.publish()
    return warehouse.table("users")


def export_delimited(
    warehouse_tables: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Write each table as pipe-delimited text under ``folder/<table>``, read
    it back with its declared schema and compare the two as multisets.

    Returns ``(table_name, rows_written, rows_read, rows_differing)``.
    """
    from tunestar.sources.delimited import read_delimited, write_delimited

    spark = next(iter(warehouse_tables.values())).sparkSession
    parts = []
    for name, df in warehouse_tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df = df.select(*STAR_TABLES[name].fieldNames())
        write_delimited(df, path)
        back = read_delimited(spark, path, STAR_TABLES[name])
        written = df.agg(F.count("*").alias("rows_written"))
        read = back.agg(F.count("*").alias("rows_read"))
        diff = count_unmatched_rows(df, back)
        row = (
            written.select(F.lit(name).alias("table_name"), "rows_written", F.lit(None).cast("long").alias("rows_read"), F.lit(None).cast("long").alias("unmatched"))
            .unionByName(read.select(F.lit(name).alias("table_name"), F.lit(None).cast("long").alias("rows_written"), "rows_read", F.lit(None).cast("long").alias("unmatched")))
            .unionByName(diff.select(F.lit(name).alias("table_name"), F.lit(None).cast("long").alias("rows_written"), F.lit(None).cast("long").alias("rows_read"), "unmatched"))
            .groupBy("table_name")
            .agg(
                F.max("rows_written").alias("rows_written"),
                F.max("rows_read").alias("rows_read"),
                F.max("unmatched").alias("rows_differing"),
            )
        )
        parts.append(row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
