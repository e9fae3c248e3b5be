"""Bookkeeping over raw snapshot lines: validity, layout, versions and deliveries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import lenient_timestamp
from ..functions.jsontext import HEAVY_KEYS, drop_json_keys
from ..functions.types import inferred_type
from ..functions.records import folder_date, is_corrupt, is_object, members, parse_fields, value_kind
from ..functions.years import chosen_years, resolve_year
from .articles import content_key
from .works import valid_lines

DATE_FIELDS = ("publication_date", "updated_date", "created_date", "updated")


def _tagged_lines(work_lines: DataFrame, entity_lines: DataFrame, article_lines: DataFrame) -> DataFrame:
    """All raw lines of the three sources as source, line_id, location, line_no, line."""
    works = work_lines.select(
        F.lit("works").alias("source"), "line_id", F.concat_ws("/", "folder", "part_name").alias("location"),
        "line_no", "line",
    )
    entities = entity_lines.select(
        F.lit("entities").alias("source"), "line_id",
        F.concat_ws("/", "entity", "folder", "part_name").alias("location"), "line_no", "line",
    )
    articles = article_lines.select(
        F.lit("articles").alias("source"), "line_id", F.col("file_name").alias("location"), "line_no", "line"
    )
    return works.unionByName(entities).unionByName(articles)


def quarantine_corrupt_lines(work_lines: DataFrame, entity_lines: DataFrame, article_lines: DataFrame) -> DataFrame:
    """Non-blank lines that do not parse as one JSON object, with where they came from."""
    lines = _tagged_lines(work_lines, entity_lines, article_lines)
    tagged = lines.select("*", F.explode(F.array(parse_fields("line", []))).alias("_p"))
    return tagged.where(is_corrupt(F.col("line"), F.col("_p"))).drop("_p")


def exact_duplicate_lines(work_lines: DataFrame, entity_lines: DataFrame, article_lines: DataFrame) -> DataFrame:
    """Line texts delivered at least twice byte for byte within a source."""
    lines = _tagged_lines(work_lines, entity_lines, article_lines)
    agg = lines.groupBy("source", F.sha2("line", 256).alias("digest")).agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("n_copies")
    )
    return agg.where(F.col("n_copies") >= 2).select("source", "first_line_id", "n_copies")


def snapshot_lines(work_lines: DataFrame, entity_lines: DataFrame) -> DataFrame:
    """Works (entity ``works``) and the other entities as one frame with ``part_path``."""
    works = work_lines.select(F.lit("works").alias("entity"), "folder", "part_name", "line_no", "line_id", "line")
    others = entity_lines.select("entity", "folder", "part_name", "line_no", "line_id", "line")
    both = works.unionByName(others)
    return both.withColumn("part_path", F.concat_ws("/", "entity", "folder", "part_name"))


def delivered_parts(work_lines: DataFrame, entity_lines: DataFrame) -> DataFrame:
    """One row per delivered part file: part_path, entity, n_lines."""
    lines = snapshot_lines(work_lines, entity_lines)
    return lines.groupBy("part_path", "entity").agg(F.count(F.lit(1)).alias("n_lines"))


def listed_parts(manifest: DataFrame) -> DataFrame:
    """Manifest entries keyed by entity, folder and file name, the last three steps of their address."""
    path = F.nullif(F.regexp_extract("url", r"([^/]+/[^/]+/[^/]+)$", 1), F.lit(""))
    return manifest.select(
        F.coalesce(path, F.col("url")).alias("part_path"), "entity", "record_count", "content_length"
    )


def reconcile_manifest(manifest: DataFrame, work_lines: DataFrame, entity_lines: DataFrame) -> DataFrame:
    """Give every listed or delivered part a status: ok, missing, unlisted or count_mismatch."""
    listed = listed_parts(manifest).select("part_path", F.col("record_count").alias("listed_count"))
    delivered = delivered_parts(work_lines, entity_lines).select("part_path", F.col("n_lines").alias("actual_count"))
    both = listed.join(delivered, "part_path", "full_outer")
    status = (
        F.when(F.col("actual_count").isNull(), F.lit("missing"))
        .when(F.col("listed_count").isNull(), F.lit("unlisted"))
        .when(F.col("listed_count") != F.col("actual_count"), F.lit("count_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return both.select("part_path", status.alias("status"), "listed_count", "actual_count")


def manifest_totals_by_entity(manifest: DataFrame, work_lines: DataFrame, entity_lines: DataFrame) -> DataFrame:
    listed = listed_parts(manifest).groupBy("entity").agg(
        F.count(F.lit(1)).alias("listed_parts"),
        F.sum("record_count").alias("listed_records"),
        F.sum("content_length").alias("listed_bytes"),
    )
    delivered = delivered_parts(work_lines, entity_lines).groupBy("entity").agg(
        F.count(F.lit(1)).alias("delivered_parts"), F.sum("n_lines").alias("delivered_lines")
    )
    both = listed.join(delivered, "entity", "full_outer")
    cols = ["listed_parts", "listed_records", "listed_bytes", "delivered_parts", "delivered_lines"]
    return both.select("entity", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def works_per_update_folder(work_lines: DataFrame) -> DataFrame:
    """Layout skew: parts, lines, valid lines and distinct ids per update-date folder."""
    parsed = parse_fields("line", ["id"])
    lines = work_lines.select("folder", "part_name", F.explode(F.array(parsed)).alias("_p"))
    ok = is_object(F.col("_p"))
    agg = lines.groupBy("folder").agg(
        F.count_distinct("part_name").alias("n_parts"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(ok, 1)).alias("n_valid"),
        F.count_distinct(F.when(ok, F.col("_p.id"))).alias("n_ids"),
    )
    agg = agg.withColumn("share", F.col("n_lines") / F.sum("n_lines").over(Window.partitionBy()))
    return agg.select(folder_date("folder").alias("folder_date"), "n_parts", "n_lines", "n_valid", "n_ids", "share")


def folder_date_drift(work_lines: DataFrame, entity_lines: DataFrame) -> DataFrame:
    """Per entity and folder date: valid lines whose own updated_date names another day."""
    lines = snapshot_lines(work_lines, entity_lines)
    valid = valid_lines(lines, ["updated_date"])
    doc_date = F.to_date(lenient_timestamp(F.col("updated_date")))
    valid = valid.select("entity", "folder_date", doc_date.alias("doc_date"))
    return valid.groupBy("entity", "folder_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("doc_date").isNotNull() & (F.col("doc_date") != F.col("folder_date")), 1)).alias(
            "n_drift"
        ),
        F.count(F.when(F.col("doc_date").isNull(), 1)).alias("n_unparsed"),
    )


def resolve_publication_year(work_lines: DataFrame) -> DataFrame:
    return work_lines.select("line_id", resolve_year(F.col("line")).alias("pub_year"))


def select_split_years(work_lines: DataFrame, years: str | Iterable[int] | None = None) -> DataFrame:
    """Those of the years chosen by :func:`chosen_years` that at least one line resolves to, ascending."""
    y = resolve_year(F.col("line"))
    found = work_lines.select(y.alias("pub_year")).where(F.col("pub_year").isin(chosen_years(years))).distinct()
    return found.orderBy("pub_year")


def parse_work_dates(work_lines: DataFrame) -> DataFrame:
    """The four date fields of valid work lines as UTC instants, and the publication year."""
    valid = valid_lines(work_lines, DATE_FIELDS)
    out = valid.select("line_id", *[lenient_timestamp(F.col(f)).alias(f) for f in DATE_FIELDS])
    return out.withColumn("pub_year", F.year("publication_date"))


def year_rule_disagreement(work_lines: DataFrame) -> DataFrame:
    """Where the split job's year rule and the loader's year rule disagree."""
    valid = valid_lines(work_lines, ["publication_date"], keep=["line"])
    both = valid.select(
        resolve_year(F.col("line")).alias("split_year"),
        F.year(lenient_timestamp(F.col("publication_date"))).alias("load_year"),
    )
    s, ld = F.col("split_year"), F.col("load_year")
    return both.groupBy("split_year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(s.isNotNull() & ld.isNotNull() & (s == ld), 1)).alias("n_same"),
        F.count(F.when(s.isNotNull() & ld.isNotNull() & (s != ld), 1)).alias("n_differ"),
        F.count(F.when(s.isNotNull() & ld.isNull(), 1)).alias("n_load_null"),
    )


def drop_heavy_field(work_lines: DataFrame, keys=HEAVY_KEYS) -> DataFrame:
    return work_lines.select("line_id", drop_json_keys(F.col("line"), keys).alias("line"))


# monotonically_increasing_id puts the task number above the low 33 bits.
_ROW_BITS = 33


def work_change_log(work_lines: DataFrame) -> DataFrame:
    """Inserts, updates and unchanged re-deliveries of each work: ``line_id``, ``id``, ``folder_date``, ``change``."""
    return ordered_changes(work_lines).drop("pos")


def ordered_changes(work_lines: DataFrame) -> DataFrame:
    """The change log with ``pos``, which grows from version to version of a work.

    A line's content is its parsed value without the heavy abstract field,
    compared as a fingerprint of the key-sorted value.

    Versions are put in order by one global sort on (id, folder date,
    updated time, line id).  That key is unique, so the range partitioner
    spreads the versions of a very frequent id over many tasks instead of
    one.  Each sorted row gets its position, and its predecessor is found by
    an equi-join on position: the row before it in its task, or for a
    task's first row the last row of the nearest earlier task.  A line is an
    insert when its predecessor belongs to another id (or there is none).
    """
    valid = valid_lines(work_lines, ["id", "updated_date"], keep=["line"]).where(F.col("id").isNotNull())
    valid = valid.select(
        "line_id", "id", "folder_date",
        lenient_timestamp(F.col("updated_date")).alias("updated_ts"),
        content_key(F.col("line"), HEAVY_KEYS).alias("content"),
    )
    # The lines are parsed once; the sort's sampling pass and the sort read
    # this narrow copy.
    valid = valid.checkpoint()
    ordered = valid.orderBy(F.asc("id"), F.asc_nulls_first("folder_date"), F.asc_nulls_first("updated_ts"), F.asc("line_id"))
    # Positions are fixed once by writing them to the checkpoint folder.
    ranked = ordered.select("line_id", "id", "folder_date", "content", F.monotonically_increasing_id().alias("pos")).checkpoint()
    task = F.shiftright(F.col("pos"), _ROW_BITS)
    # One row per non-empty task of the sort, so its size is bounded by the task count.
    ends = ranked.groupBy(task.alias("task")).agg(F.max("pos").alias("last_pos"))
    starts = ends.select("task", F.lag("last_pos").over(Window.orderBy("task")).alias("before_task"))
    first_in_task = F.col("pos") == F.shiftleft(task, _ROW_BITS)
    located = ranked.join(F.broadcast(starts), task == starts.task, "left").select(
        "line_id", "id", "folder_date", "content", "pos", F.when(first_in_task, F.col("before_task")).otherwise(F.col("pos") - 1).alias("prev_pos")
    )
    prev = ranked.select(F.col("pos").alias("prev_pos"), F.col("id").alias("prev_id"), F.col("content").alias("prev_content"))
    paired = located.join(prev, "prev_pos", "left")
    change = (
        F.when(F.col("prev_id").isNull() | (F.col("prev_id") != F.col("id")), F.lit("insert"))
        .when(F.col("prev_content") == F.col("content"), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return paired.select("line_id", "id", "folder_date", change.alias("change"), "pos")


def indexed_version_history(indexed_docs: DataFrame, work_lines: DataFrame) -> DataFrame:
    """Which version of its work each raw-index document met when it was written, and how many have followed.

    A version, a line that changed its work, is in force from its folder's date until the next
    one is; of those with one date only the last is.  A work's versions are summed up by date
    before they meet its documents, so what a document is held against is bounded by the
    number of folders, however many versions and documents the work has.

    Returns ``index_name``, ``doc_id``, ``work_id``, ``line_id`` (null if no version was in force
    yet) and ``n_newer``.
    """
    versions = ordered_changes(work_lines).where("change <> 'unchanged'")
    dated = versions.groupBy("id", "folder_date").agg(F.max_by("line_id", "pos").alias("line_id"), F.count("*").alias("n"))
    days = dated.groupBy("id").agg(F.collect_list(F.struct("folder_date", "line_id", "n")).alias("days"))
    raw = indexed_docs.where(F.col("index_name").startswith("raw_")).dropDuplicates(["index_name", "doc_id"])
    raw = raw.select("index_name", "doc_id", parse_fields("body", ["id"])["id"].alias("id"), F.to_date("indexed_at").alias("written"))
    met = raw.join(days, "id")
    begun = F.array_max(F.filter("days", lambda d: d["folder_date"] <= F.col("written")))
    met = met.select("index_name", "doc_id", F.col("id").alias("work_id"), begun.alias("met"), "days")
    later = F.filter("days", lambda d: F.col("met").isNull() | (d["folder_date"] > F.col("met.folder_date")))
    newer = F.aggregate(later, F.lit(0).cast("long"), lambda n, d: n + d["n"])
    return met.select("index_name", "doc_id", "work_id", "met.line_id", newer.alias("n_newer"))


def _top_level(lines: DataFrame) -> DataFrame:
    """Valid lines exploded to (key, value) pairs of their top-level members."""
    m = members("line")
    base = [c for c in ("line_id", "entity") if c in lines.columns]
    valid = valid_lines(lines, [], keep=["line"])
    return valid.select(*base, F.explode(m).alias("field", "value"))


def slim_works_columns(work_lines: DataFrame, cols=HEAVY_KEYS) -> DataFrame:
    """Top-level columns left after dropping ``cols``, with how many lines hold a value."""
    pairs = _top_level(work_lines).where(~F.col("field").isin(*cols))
    filled = value_kind(F.col("value")) != "null"
    return pairs.groupBy(F.col("field").alias("column")).agg(F.count(F.when(filled, 1)).alias("n_lines"))


def infer_top_level_fields(lines: DataFrame) -> DataFrame:
    """Each top-level key (case-sensitive) with the lines filling it and the Spark type inferred for it.

    Value shapes are merged by variant schema aggregation, which combines
    map-side; only one schema text per key reaches the final task.
    """
    pairs = _top_level(lines)
    agg = pairs.groupBy("field").agg(
        F.count(F.when(value_kind(F.col("value")) != "null", 1)).alias("n_lines"),
        F.schema_of_variant_agg("value").alias("_schema"),
    )
    return agg.select("field", "n_lines", inferred_type(F.col("_schema")).alias("spark_type"))


def infer_entity_fields(entity_lines: DataFrame) -> DataFrame:
    """Per entity and top-level field: lines holding a value and the JSON kinds seen."""
    pairs = _top_level(entity_lines).withColumn("kind", value_kind(F.col("value")))
    filled = F.when(F.col("kind") != "null", F.col("kind"))
    return pairs.groupBy("entity", "field").agg(
        F.count(filled).alias("n_lines"), F.sort_array(F.collect_set(filled)).alias("kinds")
    )


def profile_lines(work_lines: DataFrame, drop=HEAVY_KEYS) -> DataFrame:
    """Record count, corrupt count and sorted top-level column names of a works snapshot.

    One aggregation: each line is exploded to its top-level key names (one
    null row when it has none), the line is counted on its first row, and the
    distinct names are gathered as a set bounded by the schema's width.
    """
    parsed = parse_fields("line", [])
    lines = work_lines.select(F.explode(F.array(F.struct(parsed.alias("p"), F.col("line")))).alias("r"))
    nonblank = ~F.regexp_like(F.col("r.line"), F.lit(r"^\s*$"))
    ok = is_object(F.col("r.p"))
    keys = F.when(ok, F.map_keys(members(F.col("r.line"))))
    flat = lines.select(nonblank.alias("nonblank"), ok.alias("ok"), F.posexplode_outer(keys).alias("pos", "k"))
    head = F.col("pos").isNull() | (F.col("pos") == 0)
    agg = flat.agg(
        F.count(F.when(head & F.col("nonblank"), 1)).alias("n_records"),
        F.count(F.when(head & F.col("nonblank") & ~F.col("ok"), 1)).alias("n_corrupt"),
        F.collect_set(F.when(~F.col("k").isin(*drop), F.col("k"))).alias("columns"),
    )
    cols = F.when(F.col("n_corrupt") > 0, F.array_union(F.col("columns"), F.array(F.lit("_corrupt_record"))))
    return agg.select("n_records", "n_corrupt", F.array_sort(F.coalesce(cols, F.col("columns"))).alias("columns"))


def rebuild_abstract(index_text: Column) -> Column:
    """Plain text of an inverted word index: each word at each of its positions, joined by spaces.

    When two words claim one position, the word first in byte order wins.
    """
    m = F.from_json(index_text, "map<string,array<bigint>>")
    entries = F.filter(F.map_entries(m), lambda e: e["value"].isNotNull())
    placed = F.flatten(F.transform(entries, lambda e: F.transform(e["value"], lambda p: F.struct(p.alias("pos"), e["key"].alias("word")))))
    placed = F.filter(placed, lambda x: x["pos"].isNotNull())
    ordered = F.array_sort(placed)
    # Pair each entry with its predecessor (shifted copy) and keep the first
    # word of each position: the smallest in byte order after the sort.
    before = F.concat(F.array(F.lit(None).cast("struct<pos:bigint,word:string>")), ordered)
    pairs = F.arrays_zip(ordered.alias("cur"), before.alias("prev"))
    kept = F.filter(pairs, lambda x: x["cur"].isNotNull() & (x["prev"].isNull() | (x["cur"]["pos"] != x["prev"]["pos"])))
    words = F.transform(kept, lambda x: x["cur"]["word"])
    return F.struct(F.array_join(words, " ").alias("abstract"), F.size(words).cast("bigint").alias("n_words"))


def rewritten_parts(arrivals: DataFrame) -> DataFrame:
    """Parts listed in more than one sync round: rewritten in place, or only listed late."""
    rows = arrivals.select("part_path", "sync_round", "arrived_at").distinct()
    agg = rows.groupBy("part_path").agg(
        F.min("sync_round").alias("first_round"),
        F.max("sync_round").alias("last_round"),
        F.count_distinct("sync_round").alias("n_rounds"),
        F.min("arrived_at").alias("t0"),
        F.max("arrived_at").alias("t1"),
    )
    kind = F.when(F.col("t1") > F.col("t0"), F.lit("rewritten")).otherwise(F.lit("late_listing"))
    return agg.where(F.col("n_rounds") > 1).select(
        "part_path", F.col("first_round").cast("int"), F.col("last_round").cast("int"), kind.alias("kind")
    )


def arrival_bursts(arrivals: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Arrivals of each entity grouped into bursts split by quiet gaps of at least ``gap``.

    Session windows merge events locally in each partition before the shuffle,
    so an entity with most of the arrivals does not funnel raw rows into one task.
    """
    events = arrivals.select("entity", "part_path", "arrived_at").distinct()
    # Windows that only touch are merged too, so they end just before a full gap.
    agg = events.groupBy("entity", F.session_window("arrived_at", f"{gap} -1 microseconds").alias("w")).agg(
        F.min("arrived_at").alias("burst_start"),
        F.max("arrived_at").alias("burst_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("part_path").alias("n_parts"),
    )
    return agg.select("entity", "burst_start", "burst_end", "n_events", "n_parts")


def part_size_profile(manifest: DataFrame, split_bytes: int) -> DataFrame:
    """Per entity: listed parts, bytes, the largest part, and parts larger than ``split_bytes``.

    Gzip parts cannot be split, so each part over the input partition size
    is one oversized task; ``min_tasks`` is the task count if such parts were
    re-chunked to at most ``split_bytes`` each.
    """
    listed = listed_parts(manifest)
    over = F.col("content_length") > split_bytes
    return listed.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_parts"),
        F.sum("content_length").cast("bigint").alias("total_bytes"),
        F.max("content_length").alias("max_bytes"),
        F.count(F.when(over, 1)).alias("n_oversized"),
        F.sum(F.greatest(F.lit(1), F.ceil(F.col("content_length") / F.lit(split_bytes)))).cast("bigint").alias("min_tasks"),
    )


def plan_part_reloads(listings: DataFrame, manifest: DataFrame, prefix: str) -> DataFrame:
    """What each listing of a part file calls for: ``load``, ``reload`` or, if ``incomplete``, waiting.

    A listing is complete if it has the size that the manifest states under ``prefix`` and
    the part's path, or if the manifest doesn't list the part.  Parts are loaded when first
    complete, and again when complete with another checksum than the last time.  Other
    listings call for nothing and give no row.
    """
    listed = manifest.where(F.col("url").startswith(prefix)).groupBy(
        F.substring("url", len(prefix) + 1, 1 << 30).alias("part_path")).agg(F.max("content_length").alias("stated_bytes"))
    seen = listings.dropDuplicates(["part_path", "sync_round"]).join(listed, "part_path", "left")
    complete = F.col("stated_bytes").isNull() | (F.col("size_bytes") == F.col("stated_bytes"))
    seen = seen.withColumn("loaded", F.when(complete, F.lower("checksum")))
    earlier = Window.partitionBy("part_path").orderBy("sync_round").rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("before", F.last("loaded", ignorenulls=True).over(earlier))
    action = (
        F.when(F.col("loaded").isNull(), "incomplete").when(F.col("before").isNull(), "load").when(F.col("before") != F.col("loaded"), "reload")
    )
    return seen.select("part_path", "sync_round", action.alias("action"), "stated_bytes").where("action is not null")
