"""Copy, mirror and restore plans, and reconciliation of copy logs.

Plans are tables of (source, destination) URIs for the user's own copy tool;
nothing here copies or deletes an object.  Copy logs have one row per copy
attempt; a result other than exactly ``OK`` is a failure, and retries and
repeated rows all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.functions import json_text as J
from stowage.functions import paths as P
from stowage.functions import units as U
from stowage.operators.inventory import distinct_objects
from stowage.operators.references import WORKSPACE_ENTITY_TYPE, distinct_entities

WS = ["namespace", "workspace_name"]
OK = "OK"


def _bucket(name: str) -> str:
    """A bucket given with or without ``gs://``."""
    return name.replace(P.SCHEME, "")


def plan_copy(objects: DataFrame, destination: str, bucket_col: str = "bucket_name") -> DataFrame:
    """``gs://S/rel`` -> ``gs://D/S/rel`` for every distinct object of its bucket S."""
    d = _bucket(destination)
    objs = distinct_objects(objects.select(bucket_col, "path"))
    s = P.strip_scheme(F.col(bucket_col))
    dest = F.concat(F.lit(f"{P.SCHEME}{d}/"), s, F.lit("/"), P.below_root("path", s))
    return objs.select(s.alias("bucket"), F.col("path").alias("source"), dest.alias("destination"))


def plan_mirror(objects: DataFrame, suffix: str = "-mirror",
                bucket_col: str = "bucket_name") -> DataFrame:
    """``gs://S/rel`` -> ``gs://S{suffix}/rel``: a sibling bucket, same layout."""
    objs = distinct_objects(objects.select(bucket_col, "path"))
    s = P.strip_scheme(F.col(bucket_col))
    dest = F.concat(F.lit(P.SCHEME), s, F.lit(f"{suffix}/"), P.below_root("path", s))
    return objs.select(s.alias("bucket"), F.col("path").alias("source"), dest.alias("destination"))


def plan_restore(uris: DataFrame, column: str = "uri") -> DataFrame:
    """``gs://A/B/rel`` -> ``gs://B/rel``: undo a copy nested under the source name.

    URIs with no segment after the archive bucket are left out.
    """
    u = F.col(column)
    archive = P.uri_bucket(u)
    after = P.uri_rel(u)
    bucket = F.substring_index(after, "/", 1)
    slash = F.instr(after, "/")
    rel = F.when(slash > 0, F.substring(after, slash + 1, 1 << 30)).otherwise(F.lit(""))
    out = uris.select(archive.alias("archive_bucket"), bucket.alias("bucket"),
                      u.alias("source"),
                      F.concat(F.lit(P.SCHEME), bucket, F.lit("/"), rel).alias("destination"))
    return out.where(F.col("bucket").isNotNull() & (F.col("bucket") != ""))


def plan_restore_from_copy_log(copy_log: DataFrame, only_ok: bool = False) -> DataFrame:
    """Copy back every logged destination to its source.

    ``only_ok`` leaves out copies that failed or were skipped, which never arrived.
    """
    logged = copy_log.where(F.col("result") == OK) if only_ok else copy_log
    return logged.select("log_name", F.col("destination").alias("source"),
                           F.col("source").alias("destination"))


def plan_archive(agenda: DataFrame, objects: DataFrame) -> DataFrame:
    """For each agenda row (bucket S, destination D): copy every object of S.

    Each row names the copy log the transfer writes.
    """
    ag = agenda.select(P.strip_scheme(F.col("bucket")).alias("_s"),
                       P.strip_scheme(F.col("destination")).alias("_d"), *WS)
    objs = distinct_objects(objects.select("bucket_name", "path"))
    j = objs.join(ag, objs["bucket_name"] == ag["_s"]).where(P.under_root("path", "_s"))
    dest = F.concat(F.lit(P.SCHEME), F.col("_d"), F.lit("/"), F.col("_s"), F.lit("/"),
                    P.below_root("path", "_s"))
    return j.select(*WS, P.copy_log_name(F.col("_s"), F.col("_d")).alias("log_name"),
                    F.col("path").alias("source"), dest.alias("destination"))


def move_status(agenda: DataFrame, objects: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Each planned copy of the agenda's workspaces: ``done``, ``failed`` or ``open``.

    A copy is done if the log has its exact source and destination with result ``OK``,
    failed if it was only tried, and open if the log doesn't name it.
    """
    logged = copy_log.groupBy("source", "destination").agg(F.max(F.col("result") == OK).alias("_ok"))
    sizes = distinct_objects(objects.select("path", "size_bytes")).withColumnRenamed("path", "source")
    status = F.when(F.col("_ok"), "done").when(F.col("_ok").isNotNull(), "failed").otherwise("open")
    return (plan_archive(agenda, objects).join(sizes, "source").join(logged, ["source", "destination"], "left")
            .select(*WS, "log_name", "source", "destination", "size_bytes", status.alias("status")))


def move_summary(agenda: DataFrame, status: DataFrame) -> DataFrame:
    """Per agenda row: copies planned, done, failed and open, their bytes, and whether all arrived.

    A workspace with an empty bucket has nothing to move and is complete.
    """
    done = F.col("status") == "done"
    counts = status.groupBy(*WS).agg(
        F.count("*").alias("n_planned"), F.count_if(done).alias("n_done"),
        F.count_if(F.col("status") == "failed").alias("n_failed"), F.count_if(F.col("status") == "open").alias("n_open"),
        F.sum("size_bytes").alias("bytes_planned"), F.sum(F.when(done, F.col("size_bytes"))).alias("bytes_done"))
    figures = [c for c in counts.columns if c not in WS]
    return (agenda.select(*WS, "bucket").join(counts, WS, "left")
            .select(*WS, "bucket", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures])
            .withColumn("complete", F.col("n_done") == F.col("n_planned")))


def restore_referenced(references: DataFrame, copy_log: DataFrame, price_per_gib: float) -> DataFrame:
    """Copies back from the archive for files that arrived there and are still referenced.

    One row per original path, copied from its greatest logged destination, with the number
    of references and the fee for retrieving it.
    """
    arrived = (copy_log.where(F.col("result") == OK).groupBy("source", "destination")
               .agg(F.max("source_size").alias("size_bytes"))
               .groupBy("source").agg(F.max(F.struct("destination", "size_bytes")).alias("copy")))
    wanted = references.groupBy("path").agg(F.count("*").alias("n_references"))
    return (arrived.join(wanted, F.col("source") == F.col("path"))
            .select(F.col("copy.destination").alias("source"), F.col("path").alias("destination"),
                    F.col("copy.size_bytes").alias("size_bytes"), "n_references",
                    (F.col("copy.size_bytes") / 2 ** 30 * price_per_gib).alias("retrieval_fee")))


def copied_sources(copy_log: DataFrame) -> DataFrame:
    """Sources a log shows as copied (result exactly ``OK``); repeats kept."""
    return copy_log.where(F.col("result") == OK).select("log_name", "source")


def copy_summary(copy_log: DataFrame) -> DataFrame:
    """Per log: files and bytes attempted versus succeeded, and the two checks."""
    ok = F.col("result") == OK
    agg = copy_log.groupBy("log_name").agg(
        F.count(F.lit(1)).alias("n_files_attempted"),
        F.count_if(ok).alias("n_files_success"),
        F.coalesce(F.sum("source_size"), F.lit(0)).cast("bigint").alias("bytes_attempted"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes_transferred"))), F.lit(0)).cast("bigint")
        .alias("bytes_success"))
    return finish_copy_summary(agg)


def finish_copy_summary(agg: DataFrame) -> DataFrame:
    """Add GiB figures and the equality checks to per-log totals."""
    return agg.select(
        "log_name", "n_files_attempted", "n_files_success", "bytes_attempted", "bytes_success",
        U.gibibytes("bytes_attempted").alias("gib_attempted"),
        U.gibibytes("bytes_success").alias("gib_success"),
        (F.col("n_files_success") == F.col("n_files_attempted")).alias("all_files_succeeded"),
        (F.col("bytes_success") == F.col("bytes_attempted")).alias("all_bytes_succeeded"))


_DAY = 86_400_000_000  # microseconds


def copy_concurrency(copy_log: DataFrame) -> DataFrame:
    """Most copies at once, busy time and speed of each log.

    Equal rows are one attempt.  A sweep over start and end times counts the attempts that
    run at each of them.  It runs day by day, so that a long log spreads over tasks; each
    day begins with what still runs from the days before.
    """
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    attempts = copy_log.distinct()
    totals = attempts.groupBy("log_name").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.coalesce(F.sum(F.when(F.col("result") == OK, F.col("bytes_transferred"))), F.lit(0)).alias("bytes_copied"))
    events = attempts.select("log_name", F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("over")),
        F.struct(F.greatest(start, end).alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("over")))))
    times = events.groupBy("log_name", F.floor(F.col("at") / _DAY).alias("day"), "at").agg(
        F.sum("begun").alias("begun"), F.sum("over").alias("over"))

    change, days = F.sum(F.col("begun") - F.col("over")), Window.partitionBy("log_name").orderBy("day")
    daily = times.groupBy("log_name", "day").agg(change.alias("change"), F.min("at").alias("first"))
    daily = daily.select("log_name", "day", F.lead("first").over(days).alias("next_day"), F.coalesce(
        F.sum("change").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    in_day = Window.partitionBy("log_name", "day").orderBy("at")
    swept = times.withColumns({
        "change": change.over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "next": F.lead("at").over(in_day)}).join(daily, ["log_name", "day"])
    still = F.col("before") + F.col("change")
    busy = F.when(still > 0, F.coalesce("next", "next_day") - F.col("at")).otherwise(0)
    peak = F.max(F.struct((still + F.col("over")).alias("running"), (-F.col("at")).alias("earlier")))
    sweep = swept.groupBy("log_name").agg(peak.alias("peak"), (F.sum(busy) / 1e6).alias("busy_seconds"))
    return sweep.join(totals, "log_name").select(
        "log_name", "n_attempts", F.col("peak.running").alias("max_running"),
        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_time"), "busy_seconds", "bytes_copied",
        F.try_divide("bytes_copied", "busy_seconds").alias("bytes_per_second"))


def moved_files(copy_log: DataFrame) -> DataFrame:
    """``source`` and ``new_place`` of every file that was copied; of several places the greatest."""
    return copy_log.where(F.col("result") == OK).groupBy("source").agg(F.max("destination").alias("new_place"))


def data_model_after_move(workspaces: DataFrame, entities: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Attributes of all workspaces and metadata rows, with links to moved files renewed.

    Every string that is a moved file gives way to the file's new place, whatever its key
    and depth; all else stays as it was written.  ``n_replaced`` counts such strings.  Only
    strings go to the join, and only matches come back.
    """
    key = [*WS, "entity_type", "entity_name"]
    rows = workspaces.select(*WS, F.lit(WORKSPACE_ENTITY_TYPE).alias("entity_type"),
                             F.lit(None).cast("string").alias("entity_name"), "attributes").unionByName(
        distinct_entities(entities.select(*key, "attributes")))
    strings = rows.select(*key, F.explode(F.array_distinct(J.json_strings("attributes"))).alias("source"))
    found = strings.join(moved_files(copy_log), "source").groupBy(*key).agg(
        F.map_from_entries(F.collect_list(F.struct("source", "new_place"))).alias("moves"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in key]
    joined = rows.alias("r").join(found.alias("f"), same, "left").select("r.*", "moves")
    moves = F.coalesce("moves", F.create_map().cast("map<string,string>"))
    replaced = F.filter(J.json_strings("attributes"), lambda text: F.map_contains_key("moves", text))
    return joined.select(*key, J.replace_json_strings("attributes", moves).alias("attributes"),
                         F.when(F.col("moves").isNull(), 0).otherwise(F.size(replaced)).cast("bigint").alias("n_replaced"))


def rewrite_references(references: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Point references at their copy's destination; uncopied ones stay."""
    moved = moved_files(copy_log).withColumnRenamed("new_place", "_dest")
    j = references.join(moved, references["path"] == moved["source"], "left")
    return j.select(*references.columns,
                    F.coalesce(F.col("_dest"), F.col("path")).alias("new_path"),
                    F.col("_dest").isNotNull().alias("moved"))


def copy_verification(objects: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Every object of a copied bucket: copied, failed or not attempted.

    Buckets are in scope when some logged source lies under them.  The log is
    pre-aggregated per source (attempts, any success, successful byte counts)
    before it meets the listing, so retries never multiply object rows.
    """
    ok = F.col("result") == OK
    per_source = copy_log.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(ok.cast("int")).alias("_ok"),
        F.collect_set(F.when(ok, F.col("bytes_transferred"))).alias("_ok_bytes"))
    scope = copy_log.where(P.uri_rel("source").isNotNull()) \
        .select(P.uri_bucket("source").alias("bucket_name")).distinct()
    objs = distinct_objects(objects.select("bucket_name", "path", "size_bytes")) \
        .join(scope, "bucket_name", "left_semi")
    j = objs.join(per_source, objs["path"] == per_source["source"], "left")
    status = (F.when(F.col("_ok") == 1, F.lit("copied"))
              .when(F.col("n_attempts").isNotNull(), F.lit("failed"))
              .otherwise(F.lit("not_attempted")))
    matches = F.when((F.col("_ok") == 1) & F.col("size_bytes").isNotNull(),
                     F.array_contains("_ok_bytes", F.col("size_bytes")))
    return j.select("bucket_name", "path", "size_bytes",
                    F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
                    status.alias("status"), matches.alias("size_matches"))


def retry_failed_copies(copy_log: DataFrame) -> DataFrame:
    """Sources never copied successfully, with attempts and the last failure.

    The last attempt is the latest start, then latest end, then greatest
    result and description.
    """
    order = F.struct("start_time", "end_time", "result", "description")
    g = copy_log.groupBy("log_name", "source").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max((F.col("result") == OK).cast("int")).alias("_ok"),
        F.max_by(F.struct("result", "description"), order).alias("_last"),
        F.max("destination").alias("destination"))
    return g.where(F.col("_ok") == 0).select(
        "log_name", "source", "destination", "n_attempts",
        F.col("_last.result").alias("last_result"),
        F.col("_last.description").alias("last_description"))
