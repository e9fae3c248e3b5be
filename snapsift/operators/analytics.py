"""Reports over the current works and entity tables.

Every report starts from :func:`current_works` (one row per work id) and
derives its small per-work values *before* the merge, so the shuffle carries
numbers and short strings instead of whole documents.  Per-year top-k lists
use ``row_number() <= k`` over a window, which Spark turns into a partial
group limit ahead of the shuffle, so a crowded year is cut down map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.records import json_int, value_kind
from ..functions.text import doi_key, name_key
from ..plans.session import saved
from .works import abstract_index, authorships, concepts, current_entities, current_works


def _share(df: DataFrame, num: str, out: str = "share") -> DataFrame:
    """Add ``num`` over its column total; the frame is an already-aggregated report."""
    return df.withColumn(out, F.col(num) / F.sum(num).over(Window.partitionBy()))


def works_per_year_and_type(work_lines: DataFrame) -> DataFrame:
    cur = current_works(work_lines, ["type"])
    return cur.groupBy("pub_year", "type").agg(F.count(F.lit(1)).alias("n_works"))


def works_per_language(work_lines: DataFrame) -> DataFrame:
    cur = current_works(work_lines, ["language"], with_year=False)
    lang = F.lower(F.trim(F.col("language")))
    agg = cur.groupBy(lang.alias("language")).agg(F.count(F.lit(1)).alias("n_works"))
    return _share(agg, "n_works").select("language", "n_works", F.col("share").cast("double"))


def cited(text: Column) -> Column:
    """``cited_by_count`` as an integer; numeric text counts, anything else is NULL."""
    return json_int(text)


def top_cited_works_per_year(work_lines: DataFrame, k: int = 10) -> DataFrame:
    cur = current_works(work_lines, ["cited_by_count"]).select(
        "id", "pub_year", cited(F.col("cited_by_count")).alias("cited")
    )
    cur = cur.where(F.col("pub_year").isNotNull() & F.col("cited").isNotNull())
    w = Window.partitionBy("pub_year").orderBy(F.desc("cited"), F.asc("id"))
    ranked = cur.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("pub_year", F.col("rank").cast("int"), "id", "cited")


def citation_quantiles_per_year(work_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile citations per year from a mergeable quantile sketch."""
    cur = current_works(work_lines, ["cited_by_count"]).select(
        "pub_year", cited(F.col("cited_by_count")).alias("cited")
    )
    cur = cur.where(F.col("pub_year").isNotNull() & F.col("cited").isNotNull())
    q = F.percentile_approx("cited", [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("pub_year").agg(F.count(F.lit(1)).alias("n_works"), q.alias("q"))
    return agg.select(
        "pub_year", "n_works", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def _author_ids(text: Column) -> Column:
    return F.transform(authorships(text), lambda a: a["author"]["id"])


def distinct_authors_per_year(work_lines: DataFrame) -> DataFrame:
    """Works and distinct author ids per year, exact, in one pass over the snapshot.

    Both distinct counts are planned as one expand-and-aggregate: rows are
    first reduced to distinct (year, work) and (year, author) keys, which
    spread a crowded year over many tasks, and then counted per year.
    """
    cur = current_works(work_lines, derived={"authors": _author_ids(F.col("authorships"))}, fields=["authorships"])
    cur = cur.where(F.col("pub_year").isNotNull())
    flat = cur.select("pub_year", "id", F.explode_outer("authors").alias("author_id"))
    return flat.groupBy("pub_year").agg(
        F.count_distinct("id").alias("n_works"), F.count_distinct("author_id").alias("n_authors")
    )


def authorship_size_distribution(work_lines: DataFrame) -> DataFrame:
    a = authorships(F.col("authorships"))
    n = F.when(a.isNull(), F.lit(0)).otherwise(F.size(a)).cast("int")
    cur = current_works(work_lines, fields=["authorships"], derived={"n_authors": n}, with_year=False)
    return cur.groupBy("n_authors").agg(F.count(F.lit(1)).alias("n_works"))


def _joined(lists: Column) -> Column:
    """The elements of all lists in one; a missing list has none."""
    return F.flatten(F.filter(lists, lambda x: x.isNotNull()))


def institution_ids(text: Column) -> Column:
    """The institutions of all authorships, repeats and nulls included."""
    return _joined(F.transform(authorships(text), lambda a: a["institutions"]["id"]))


def institution_work_counts(work_lines: DataFrame) -> DataFrame:
    pairs = _joined(
        F.transform(
            authorships(F.col("authorships")),
            lambda a: F.transform(
                a["institutions"], lambda i: F.struct(i["id"].alias("inst"), a["author"]["id"].alias("author"))
            ),
        )
    )
    cur = current_works(work_lines, fields=["authorships"], derived={"pairs": pairs}, with_year=False)
    flat = cur.select("id", F.explode("pairs").alias("p")).select("id", "p.inst", "p.author")
    flat = flat.where(F.col("inst").isNotNull())
    return flat.groupBy(F.col("inst").alias("institution_id")).agg(
        F.count_distinct("id").alias("n_works"), F.count_distinct("author").alias("n_authors")
    )


def abstract_words(text: Column) -> Column:
    """Positions in an inverted word index: the summed lengths of its lists."""
    m = abstract_index(text)
    return F.aggregate(F.map_values(m), F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(F.size(x), F.lit(0)))


def abstract_length_by_year(work_lines: DataFrame) -> DataFrame:
    words = abstract_words(F.col("abstract_inverted_index"))
    cur = current_works(work_lines, fields=["abstract_inverted_index"], derived={"words": words})
    cur = cur.where(F.col("pub_year").isNotNull())
    has = F.col("words") > 0
    return cur.groupBy("pub_year").agg(
        F.count(F.lit(1)).alias("n_works"),
        F.count(F.when(has, 1)).alias("n_with_abstract"),
        F.avg(F.when(has, F.col("words"))).alias("avg_words"),
        F.max(F.when(has, F.col("words"))).cast("bigint").alias("max_words"),
    )


def retraction_rate_by_year(work_lines: DataFrame) -> DataFrame:
    v = F.col("is_retracted")
    flag = (value_kind(v) == "boolean") & F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False))
    cur = current_works(
        work_lines, fields=["is_retracted"], derived={"retracted": F.coalesce(flag, F.lit(False))},
        variant_fields=["is_retracted"],
    )
    cur = cur.where(F.col("pub_year").isNotNull())
    agg = cur.groupBy("pub_year").agg(
        F.count(F.lit(1)).alias("n_works"), F.count(F.when(F.col("retracted"), 1)).alias("n_retracted")
    )
    return agg.withColumn("rate", F.col("n_retracted") / F.col("n_works"))


def doi_coverage_by_type(work_lines: DataFrame) -> DataFrame:
    cur = current_works(work_lines, ["type", "doi"], with_year=False)
    has = F.coalesce(F.length(F.trim(F.col("doi"))) > 0, F.lit(False))
    agg = cur.groupBy("type").agg(F.count(F.lit(1)).alias("n_works"), F.count(F.when(has, 1)).alias("n_with_doi"))
    return agg.withColumn("share", F.col("n_with_doi") / F.col("n_works"))


def duplicate_dois(work_lines: DataFrame) -> DataFrame:
    cur = current_works(work_lines, ["doi"], with_year=False).where(F.length(F.trim(F.col("doi"))) > 0)
    keyed = cur.select(doi_key(F.col("doi")).alias("doi"), "id").distinct()
    agg = keyed.groupBy("doi").agg(F.count(F.lit(1)).alias("n_works"), F.sort_array(F.collect_list("id")).alias("ids"))
    return agg.where(F.col("n_works") >= 2)


def author_name_variants(work_lines: DataFrame) -> DataFrame:
    named = F.transform(
        authorships(F.col("authorships")),
        lambda a: F.struct(a["author"]["id"].alias("author_id"), a["author"]["display_name"].alias("name")),
    )
    cur = current_works(work_lines, fields=["authorships"], derived={"named": named}, with_year=False)
    flat = cur.select("id", F.explode("named").alias("a")).select("id", "a.author_id", "a.name")
    flat = flat.where(F.col("author_id").isNotNull() & F.col("name").isNotNull())
    # Folding a name takes Python, so each author's names are reduced to different ones first.
    flat = saved(flat, "author-names")
    names = flat.select("author_id", "name").distinct().withColumn("key", name_key(F.col("name")))
    variants = names.groupBy("author_id").agg(F.count_distinct("key").alias("n_variants")).where(F.col("n_variants") >= 2)
    counts = flat.groupBy("author_id").agg(F.count_distinct("id").alias("n_works"))
    return variants.join(counts, "author_id").select("author_id", "n_variants", "n_works")


def _work_concepts(work_lines: DataFrame) -> DataFrame:
    """One row per (work, concept key) with the work's best score for it."""
    items = F.transform(
        concepts(F.col("concepts")),
        lambda c: F.struct(
            F.lower(F.trim(c["display_name"])).alias("concept"), c["score"].try_cast("double").alias("score")
        ),
    )
    cur = current_works(work_lines, fields=["concepts"], derived={"items": items})
    flat = cur.select("id", "pub_year", F.explode("items").alias("c")).select("id", "pub_year", "c.concept", "c.score")
    flat = flat.where(F.col("concept").isNotNull())
    return flat.groupBy("id", "pub_year", "concept").agg(F.max("score").alias("score"))


def concept_frequency(work_lines: DataFrame) -> DataFrame:
    per_work = _work_concepts(work_lines)
    return per_work.groupBy("concept").agg(F.count(F.lit(1)).alias("n_works"), F.avg("score").alias("mean_score"))


def top_concepts_per_year(work_lines: DataFrame, k: int = 5) -> DataFrame:
    per_work = _work_concepts(work_lines).where(F.col("pub_year").isNotNull())
    counts = per_work.groupBy("pub_year", "concept").agg(F.count(F.lit(1)).alias("n_works"))
    w = Window.partitionBy("pub_year").orderBy(F.desc("n_works"), F.asc("concept"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("pub_year", F.col("rank").cast("int"), "concept", "n_works")


def works_by_institution_country(work_lines: DataFrame, entity_lines: DataFrame) -> DataFrame:
    """Works per country of the institutions their authorships list.

    The institution table is the current ``institutions`` entity.  The join
    is left to the planner: adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    cur = current_works(work_lines, fields=["authorships"], derived={"insts": institution_ids(F.col("authorships"))}, with_year=False)
    listed = cur.select("id", F.explode("insts").alias("institution_id")).where(F.col("institution_id").isNotNull())
    inst = current_entities(entity_lines.where(F.col("entity") == "institutions"), ["country_code"]).select(
        F.col("id").alias("institution_id"), "country_code"
    )
    joined = listed.join(inst, "institution_id", "left")
    return joined.groupBy("country_code").agg(
        F.count_distinct("id").alias("n_works"), F.count_distinct("institution_id").alias("n_institutions")
    )


def entity_counts_by_year(entity_lines: DataFrame) -> DataFrame:
    cur = current_entities(entity_lines, ["counts_by_year"])
    items = F.from_json(F.col("counts_by_year"), "array<struct<year: string, works_count: string>>")
    flat = cur.select("entity", "id", F.explode(items).alias("c")).select(
        "entity",
        "id",
        json_int(F.col("c.year")).try_cast("int").alias("year"),
        json_int(F.col("c.works_count")).alias("works_count"),
    )
    flat = flat.where(F.col("year").isNotNull() & F.col("works_count").isNotNull())
    return flat.groupBy("entity", "year").agg(
        F.count_distinct("id").alias("n_records"), F.sum("works_count").cast("bigint").alias("works_count")
    )


def author_works_count_check(work_lines: DataFrame, entity_lines: DataFrame) -> DataFrame:
    """Each current author record's stated ``works_count`` against the current works listing the author.

    Columns: ``author_id``, ``stated_works`` (may be null), ``listed_works``
    (distinct current works whose authorships name the author), ``difference``.
    """
    ids = F.array_distinct(F.transform(authorships(F.col("authorships")), lambda a: a["author"]["id"]))
    cur = current_works(work_lines, fields=["authorships"], derived={"authors": ids}, with_year=False)
    listed = cur.select(F.explode("authors").alias("author_id")).where(F.col("author_id").isNotNull())
    listed = listed.groupBy("author_id").agg(F.count(F.lit(1)).alias("listed_works"))
    authors = current_entities(entity_lines.where(F.col("entity") == "authors"), ["works_count"]).select(
        F.col("id").alias("author_id"), json_int(F.col("works_count")).alias("stated_works")
    )
    out = authors.join(listed, "author_id", "left").withColumn("listed_works", F.coalesce("listed_works", F.lit(0)))
    return out.withColumn("difference", F.col("stated_works") - F.col("listed_works"))


def author_h_index(work_lines: DataFrame) -> DataFrame:
    """Works, citations and h-index of every author of current works.

    The h-index is the largest h such that h works have h citations or more each.  Works
    are counted by author and citation number first, so what an author's window holds is
    bounded by the different citation numbers, not by the works.
    """
    fields = {"authors": F.array_distinct(_author_ids(F.col("authorships"))), "cited": F.coalesce(cited(F.col("cited_by_count")), F.lit(0))}
    cur = current_works(work_lines, fields=["authorships", "cited_by_count"], derived=fields, with_year=False)
    flat = cur.select(F.explode("authors").alias("author_id"), "cited").where(F.col("author_id").isNotNull())
    counts = flat.groupBy("author_id", "cited").agg(F.count("*").alias("n"))
    reached = F.sum("n").over(Window.partitionBy("author_id").orderBy(F.desc("cited")))
    return counts.withColumn("h", F.least(reached, "cited")).groupBy("author_id").agg(
        F.sum("n").alias("n_works"),
        F.sum(F.col("n") * F.col("cited")).alias("n_citations"),
        F.greatest(F.max("h"), F.lit(0)).cast("int").alias("h_index"),
    )
