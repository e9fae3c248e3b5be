"""Report jobs over the raw line tables of a snapshot delivery.

Each job takes a session and the folder holding the line tables
(``work_lines``, ``entity_lines``, ``article_lines``, ``snapshot_manifest``,
``part_arrivals``, ``indexed_docs`` as Parquet) and returns a DataFrame.
Nothing is collected: the caller decides whether to show, write or count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as A
from ..operators import graph as G
from ..operators import learn as L
from ..operators import similarity as M
from ..operators import articles as R
from ..operators import fields as N
from ..operators import places as P
from ..operators import publications as D
from ..operators import search as Q
from ..operators import index as I
from ..operators import snapshot as S
from ..operators import works as W
from ..plans import growth, reindex
from ..plans.session import saved, shared_dir, use_snapshot_settings
from ..sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_snapshot_settings(spark)
    return read_table(spark, base, name)


# --- works: current versions and their reports -------------------------------------------


def latest_work_versions(spark: SparkSession, base: str) -> DataFrame:
    return W.latest_work_versions(_t(spark, base, "work_lines"))


def latest_entity_versions(spark: SparkSession, base: str) -> DataFrame:
    return W.latest_entity_versions(_t(spark, base, "entity_lines"))


def works_per_year_and_type(spark: SparkSession, base: str) -> DataFrame:
    return A.works_per_year_and_type(_t(spark, base, "work_lines"))


def works_per_language(spark: SparkSession, base: str) -> DataFrame:
    return A.works_per_language(_t(spark, base, "work_lines"))


def top_cited_works_per_year(spark: SparkSession, base: str) -> DataFrame:
    return A.top_cited_works_per_year(_t(spark, base, "work_lines"))


def citation_quantiles_per_year(spark: SparkSession, base: str) -> DataFrame:
    return A.citation_quantiles_per_year(_t(spark, base, "work_lines"))


def distinct_authors_per_year(spark: SparkSession, base: str) -> DataFrame:
    return A.distinct_authors_per_year(_t(spark, base, "work_lines"))


def authorship_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    return A.authorship_size_distribution(_t(spark, base, "work_lines"))


def institution_work_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.institution_work_counts(_t(spark, base, "work_lines"))


def abstract_length_by_year(spark: SparkSession, base: str) -> DataFrame:
    return A.abstract_length_by_year(_t(spark, base, "work_lines"))


def retraction_rate_by_year(spark: SparkSession, base: str) -> DataFrame:
    return A.retraction_rate_by_year(_t(spark, base, "work_lines"))


def doi_coverage_by_type(spark: SparkSession, base: str) -> DataFrame:
    return A.doi_coverage_by_type(_t(spark, base, "work_lines"))


def duplicate_dois(spark: SparkSession, base: str) -> DataFrame:
    return A.duplicate_dois(_t(spark, base, "work_lines"))


def author_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return A.author_name_variants(_t(spark, base, "work_lines"))


def concept_frequency(spark: SparkSession, base: str) -> DataFrame:
    return A.concept_frequency(_t(spark, base, "work_lines"))


def top_concepts_per_year(spark: SparkSession, base: str) -> DataFrame:
    return A.top_concepts_per_year(_t(spark, base, "work_lines"))


def works_by_institution_country(spark: SparkSession, base: str) -> DataFrame:
    return A.works_by_institution_country(_t(spark, base, "work_lines"), _t(spark, base, "entity_lines"))


def entity_counts_by_year(spark: SparkSession, base: str) -> DataFrame:
    return A.entity_counts_by_year(_t(spark, base, "entity_lines"))


def rebuild_abstract_text(spark: SparkSession, base: str) -> DataFrame:
    """Plain-text abstracts of current works rebuilt from their inverted word index."""
    wl = _t(spark, base, "work_lines")
    rebuilt = S.rebuild_abstract(F.col("abstract_inverted_index"))
    cur = W.current_works(wl, fields=["abstract_inverted_index"], derived={"r": rebuilt})
    out = cur.select("id", "r.abstract", "r.n_words")
    return out.where(F.col("n_words") > 0)


def coauthor_components(spark: SparkSession, base: str) -> DataFrame:
    return G.coauthor_components(_t(spark, base, "work_lines"))


def near_duplicate_titles(spark: SparkSession, base: str) -> DataFrame:
    return M.near_duplicate_titles(_t(spark, base, "work_lines"))


def classify_work_type(spark: SparkSession, base: str) -> DataFrame:
    return L.classify_work_type(_t(spark, base, "work_lines"))


def predict_missing_language(spark: SparkSession, base: str) -> DataFrame:
    return L.predict_missing_language(_t(spark, base, "work_lines"))


def preview_works(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """A few loaded works with id, display name and publication year."""
    from ..plans.loads import work_documents
    from ..operators.works import valid_lines

    valid = valid_lines(_t(spark, base, "work_lines"), [], keep=["line"])
    docs = work_documents(valid.select("line_id", "line"))
    return docs.limit(n).select("id", "display_name", "pub_year")


# --- raw lines: parsing, validity and layout ---------------------------------------------


def resolve_publication_year(spark: SparkSession, base: str) -> DataFrame:
    return S.resolve_publication_year(_t(spark, base, "work_lines"))


def select_split_years(spark: SparkSession, base: str, years: str = "") -> DataFrame:
    return S.select_split_years(_t(spark, base, "work_lines"), years)


def parse_work_dates(spark: SparkSession, base: str) -> DataFrame:
    return S.parse_work_dates(_t(spark, base, "work_lines"))


def year_rule_disagreement(spark: SparkSession, base: str) -> DataFrame:
    return S.year_rule_disagreement(_t(spark, base, "work_lines"))


def drop_heavy_field(spark: SparkSession, base: str) -> DataFrame:
    return S.drop_heavy_field(_t(spark, base, "work_lines"))


def work_change_log(spark: SparkSession, base: str) -> DataFrame:
    return S.work_change_log(_t(spark, base, "work_lines"))


def works_per_update_folder(spark: SparkSession, base: str) -> DataFrame:
    return S.works_per_update_folder(_t(spark, base, "work_lines"))


def folder_date_drift(spark: SparkSession, base: str) -> DataFrame:
    return S.folder_date_drift(_t(spark, base, "work_lines"), _t(spark, base, "entity_lines"))


def profile_works(spark: SparkSession, base: str) -> DataFrame:
    return S.profile_lines(_t(spark, base, "work_lines"))


def slim_works_columns(spark: SparkSession, base: str) -> DataFrame:
    return S.slim_works_columns(_t(spark, base, "work_lines"))


def infer_work_fields(spark: SparkSession, base: str) -> DataFrame:
    return S.infer_top_level_fields(_t(spark, base, "work_lines"))


def infer_entity_fields(spark: SparkSession, base: str) -> DataFrame:
    return S.infer_entity_fields(_t(spark, base, "entity_lines"))


def quarantine_corrupt_lines(spark: SparkSession, base: str) -> DataFrame:
    """Set corrupt lines aside in a table of their own, and return it."""
    lines = S.quarantine_corrupt_lines(
        _t(spark, base, "work_lines"), _t(spark, base, "entity_lines"), _t(spark, base, "article_lines")
    )
    return saved(lines, "corrupt-lines")


def exact_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    return S.exact_duplicate_lines(
        _t(spark, base, "work_lines"), _t(spark, base, "entity_lines"), _t(spark, base, "article_lines")
    )


def reconcile_manifest(spark: SparkSession, base: str) -> DataFrame:
    return S.reconcile_manifest(
        _t(spark, base, "snapshot_manifest"), _t(spark, base, "work_lines"), _t(spark, base, "entity_lines")
    )


def manifest_totals_by_entity(spark: SparkSession, base: str) -> DataFrame:
    return S.manifest_totals_by_entity(
        _t(spark, base, "snapshot_manifest"), _t(spark, base, "work_lines"), _t(spark, base, "entity_lines")
    )


def rewritten_parts(spark: SparkSession, base: str) -> DataFrame:
    return S.rewritten_parts(_t(spark, base, "part_arrivals"))


def arrival_bursts(spark: SparkSession, base: str) -> DataFrame:
    return S.arrival_bursts(_t(spark, base, "part_arrivals"))


# --- article export ----------------------------------------------------------------------


def derive_article_id(spark: SparkSession, base: str) -> DataFrame:
    recs = R.with_article_id(R.article_records(_t(spark, base, "article_lines")))
    return recs.select("line_id", "id")


def normalize_article_dates(spark: SparkSession, base: str) -> DataFrame:
    recs = R.normalized_dates(R.article_records(_t(spark, base, "article_lines")))
    return recs.select("line_id", *R.DATE_FIELDS)


def wrap_processing_date(spark: SparkSession, base: str) -> DataFrame:
    recs = R.article_records(_t(spark, base, "article_lines"))
    return recs.select("line_id", R.wrapped_processing_date(F.col("processing_date")).alias("processing_date"))


def stringify_article(spark: SparkSession, base: str) -> DataFrame:
    recs = R.article_records(_t(spark, base, "article_lines"))
    return recs.select("line_id", R.article_text(F.col("article")).alias("article"))


def article_collection_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.article_collection_summary(_t(spark, base, "article_lines"))


def article_date_quality(spark: SparkSession, base: str) -> DataFrame:
    return R.article_date_quality(_t(spark, base, "article_lines"))


def article_reexports(spark: SparkSession, base: str) -> DataFrame:
    return R.article_reexports(_t(spark, base, "article_lines"))


def infer_article_fields_pruned(spark: SparkSession, base: str) -> DataFrame:
    return R.infer_article_fields_pruned(_t(spark, base, "article_lines"))


# --- search index ------------------------------------------------------------------------


def index_export_diff(spark: SparkSession, base: str) -> DataFrame:
    return I.index_export_diff(_t(spark, base, "indexed_docs"), _t(spark, base, "article_lines"))


def index_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    return I.index_duplicate_documents(_t(spark, base, "indexed_docs"))


def index_docs_per_month(spark: SparkSession, base: str) -> DataFrame:
    return I.index_docs_per_month(_t(spark, base, "indexed_docs"))


def upsert_articles_into_index(spark: SparkSession, base: str) -> DataFrame:
    """What the articles index will hold once the cleaned export is written to it by id.

    Only export files whose names end in ``.json`` are part of a load.
    """
    lines = _t(spark, base, "article_lines").where(F.col("file_name").endswith(".json"))
    return I.upsert_articles_into_index(_t(spark, base, "indexed_docs"), lines)


def append_works_to_index(spark: SparkSession, base: str) -> DataFrame:
    """How many documents each work will have in the raw works index after one more append of the works lines."""
    out = I.append_works_counts(_t(spark, base, "indexed_docs"), _t(spark, base, "work_lines"))
    return out.select("work_id", "n_docs")


def bulk_batches(spark: SparkSession, base: str) -> DataFrame:
    """Bulk requests of at most 10,000 documents and 10 MiB for the article load."""
    lines = _t(spark, base, "article_lines").where(F.col("file_name").endswith(".json"))
    valid = W.valid_lines(lines, [], keep=["line", "file_name"])
    return I.bulk_batches(I.load_documents(valid).where(F.col("id").isNotNull()))


def author_works_count_check(spark: SparkSession, base: str) -> DataFrame:
    return A.author_works_count_check(_t(spark, base, "work_lines"), _t(spark, base, "entity_lines"))


def index_stale_documents(spark: SparkSession, base: str) -> DataFrame:
    return I.index_stale_documents(_t(spark, base, "indexed_docs"), _t(spark, base, "work_lines"))


def part_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Listed part sizes per entity against the session's input partition size."""
    manifest = _t(spark, base, "snapshot_manifest")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes", "134217728")
    return S.part_size_profile(manifest, spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(split))


# --- authors, sources and links between tables ----------------------------------------------


def author_h_index(spark: SparkSession, base: str) -> DataFrame:
    return A.author_h_index(_t(spark, base, "work_lines"))


def works_per_source(spark: SparkSession, base: str) -> DataFrame:
    return P.works_per_source(_t(spark, base, "work_lines"), _t(spark, base, "work_locations"), _t(spark, base, "entity_lines"))


def link_articles_to_works(spark: SparkSession, base: str) -> DataFrame:
    return P.link_articles_to_works(_t(spark, base, "article_lines"), _t(spark, base, "work_locations"))


def enrich_works_documents(spark: SparkSession, base: str) -> DataFrame:
    """Index current works with their sources and countries, and return the documents as indexed."""
    tables = [_t(spark, base, name) for name in ("work_lines", "work_locations", "entity_lines")]
    target = shared_dir(spark, "index")
    reindex.load_enriched_works(*tables, target)
    return reindex.read_enriched_works(spark, target)


# --- before and after a load ------------------------------------------------------------------


def find_mapping_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return N.find_mapping_conflicts(_t(spark, base, "work_lines"), _t(spark, base, "entity_lines"), _t(spark, base, "article_lines"))


def prune_article_fields(spark: SparkSession, base: str) -> DataFrame:
    return N.prune_fields(_t(spark, base, "article_lines"))


def index_body_drift(spark: SparkSession, base: str) -> DataFrame:
    return reindex.index_body_drift(_t(spark, base, "indexed_docs"), _t(spark, base, "work_lines"))


def rebuild_works_index_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Turn the append-only raw works index into a new one that holds each work once."""
    old = _t(spark, base, "indexed_docs").where("index_name = 'raw_works'").dropDuplicates(["doc_id"])
    return reindex.rebuild_works_index(old, _t(spark, base, "work_lines"), shared_dir(spark, "index"))


def plan_part_reloads(spark: SparkSession, base: str, prefix: str = "s3://example-snapshot-bucket/data/") -> DataFrame:
    """Which landed part files to load, reload or hold back after each sync round."""
    return S.plan_part_reloads(_t(spark, base, "part_listings"), _t(spark, base, "snapshot_manifest"), prefix)


def snapshot_growth_profile(spark: SparkSession, base: str, profiles: str | None = None) -> DataFrame:
    """How the works snapshot grew with each update folder; ``profiles`` keeps what earlier runs found."""
    profiles = profiles or shared_dir(spark, "folder-profiles")
    growth.profile_folders(_t(spark, base, "work_lines"), profiles)
    return growth.growth_profile(spark, profiles)


def indexed_version_history(spark: SparkSession, base: str) -> DataFrame:
    """The version of its work that each raw-index document met, and how many have followed."""
    return S.indexed_version_history(_t(spark, base, "indexed_docs"), _t(spark, base, "work_lines"))


# --- publications and search ---------------------------------------------------------------------


def merge_duplicate_works(spark: SparkSession, base: str) -> DataFrame:
    """Current works grouped into publications, with the articles that they lead to."""
    return D.merge_duplicate_works(*(_t(spark, base, name) for name in ("work_lines", "work_locations", "article_lines")))


def search_works_by_topic(spark: SparkSession, base: str) -> DataFrame:
    """The ten works whose titles best match each topic's name."""
    return Q.search_works_by_topic(_t(spark, base, "work_lines"), _t(spark, base, "entity_lines"))
