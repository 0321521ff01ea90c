"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes every result as
Parquet below the shared checkpoint folder and hands it to the next stage.  All stages but the
last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.documents import documents
from landfall.llm.language import UNDETERMINED, identify_languages, learn_languages
from landfall.llm.mixing import mix_documents
from landfall.llm.personal_data import mask_personal_data
from landfall.llm.pieces import encode_documents
from landfall.llm.simhash import drop_near_duplicates
from landfall.session import stage


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the present length of ``text``."""
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language, and fill in ``lang`` where it is missing.

    If no document has a ``lang`` to learn from, all texts with letters stay, and ``lang`` stays null.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_persons(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return _recounted(mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return _recounted(mix_documents(docs, whole_texts=True))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as SentencePiece ids, with the text that these give back."""
    return encode_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_duplicates),
    ("personal_data", mask_persons),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = documents(spark, folder)
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, folder), f"pipeline-{name}")
    return docs
