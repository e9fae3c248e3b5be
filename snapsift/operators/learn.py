"""Fill missing work metadata with models trained on the works that have it.

Both models are Spark ML pipelines trained and applied on the executors:
hashed features (no vocabulary pass), then a linear model whose size does
not grow with the data.  Works that carry the label train the model; works
missing it get a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.session import saved
from .works import authorships, current_works


def work_type_frame(work_lines: DataFrame) -> DataFrame:
    """Current works with the text and metadata the type model reads."""
    n_auth = F.coalesce(F.size(authorships(F.col("authorships"))), F.lit(0)).cast("double")
    cur = current_works(
        work_lines,
        fields=["type", "title", "doi", "authorships"],
        derived={
            "type": F.col("type"),
            "title": F.col("title"),
            "has_doi": (F.length(F.trim(F.col("doi"))) > 0).cast("double"),
            "n_authors": n_auth,
        },
    )
    return cur.select(
        "id", "type", F.coalesce(F.lower(F.col("title")), F.lit("")).alias("text"),
        F.coalesce("has_doi", F.lit(0.0)).alias("has_doi"), "n_authors",
        F.coalesce(F.col("pub_year").cast("double"), F.lit(0.0)).alias("year"),
    )


def type_pipeline(num_features: int = 1 << 14) -> Pipeline:
    """Title words (TF-IDF) plus DOI presence, author count and year into multinomial logistic regression.

    Rows need a numeric ``label`` (see :class:`StringIndexer`) to train.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\W+", minTokenLength=1),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="tfidf"),
            VectorAssembler(inputCols=["tfidf", "has_doi", "n_authors", "year"], outputCol="features"),
            LogisticRegression(maxIter=20, regParam=0.01, family="multinomial"),
        ]
    )


def classify_work_type(work_lines: DataFrame) -> DataFrame:
    """Every current work's type: as given, or predicted where it is missing.

    Columns: ``id``, ``type``, ``predicted`` (true where filled by the model),
    ``confidence`` (the model's probability for a filled type).
    """
    # The optimizer passes over the training rows many times; keep them
    # materialized instead of re-parsing the snapshot on every pass.
    frame = saved(work_type_frame(work_lines), "work-types")
    known = frame.where(F.col("type").isNotNull())
    indexer = StringIndexer(inputCol="type", outputCol="label").fit(known)
    labels = indexer.labels
    model = type_pipeline().fit(indexer.transform(known))
    missing = frame.where(F.col("type").isNull())
    scored = model.transform(missing)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(scored)
    filled = scored.select(
        "id", F.col("predicted_type").alias("type"), F.lit(True).alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    given = known.select("id", "type", F.lit(False).alias("predicted"), F.lit(None).cast("double").alias("confidence"))
    return given.unionByName(filled)


def language_frame(work_lines: DataFrame) -> DataFrame:
    """Current works with a title: ``id``, declared ``language`` (lower-cased, may be null), ``title``."""
    cur = current_works(
        work_lines, fields=["language", "title"],
        derived={"language": F.lower(F.trim(F.col("language"))), "title": F.col("title")}, with_year=False,
    )
    return cur.select("id", "language", F.lower(F.col("title")).alias("title")).where(F.col("title").isNotNull())


def language_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Character trigrams of the title, hashed, into a multinomial naive Bayes model."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="title", outputCol="chars", pattern="", gaps=True, minTokenLength=1),
            NGram(n=3, inputCol="chars", outputCol="trigrams"),
            HashingTF(inputCol="trigrams", outputCol="features", numFeatures=num_features),
            NaiveBayes(modelType="multinomial", smoothing=0.5),
        ]
    )


def predict_missing_language(work_lines: DataFrame) -> DataFrame:
    """Predicted language for current works that declare none.

    Columns: ``id``, ``language`` (predicted code), ``confidence``.
    """
    frame = saved(language_frame(work_lines), "work-languages")
    known = frame.where(F.col("language").isNotNull() & (F.col("language") != ""))
    indexer = StringIndexer(inputCol="language", outputCol="label").fit(known)
    labels = indexer.labels
    model = language_pipeline().fit(indexer.transform(known))
    missing = frame.where(F.col("language").isNull() | (F.col("language") == ""))
    scored = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(model.transform(missing))
    return scored.select(
        "id", F.col("predicted").alias("language"), F.array_max(vector_to_array("probability")).alias("confidence")
    )
