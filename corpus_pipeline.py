"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; its result is
written and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.decontamination import contaminated
from waveplan.llm.language_id import UNDETERMINED, train_language_model, with_language
from waveplan.llm.line_dedup import remove_repeated_lines
from waveplan.llm.packing import pack_sequences
from waveplan.llm.simhash import near_duplicates
from waveplan.llm.storage import landed, stored


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Give each row without ``doc_id`` one of its own, above all others, so that later stages judge it by itself."""
    last = docs.agg(F.max("doc_id")).first()[0] or 0
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.monotonically_increasing_id() + (last + 1)))


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, such as those without text or letters.

    If no document is labelled with its language, none can be learned, and all with a letter stay. Those left all
    have a ``doc_id``. Repeated rows are judged alike; no documents give none.
    """
    own, model = with_own_ids(docs), train_language_model(docs)
    if model is None:
        return own.where(F.col("text").rlike(r"\p{L}"))
    return with_language(own, model).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut runs of lines that stand in an earlier place too; documents that this leaves without text go."""
    cut = remove_repeated_lines(docs).where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near copies."""
    others = stored(near_duplicates(docs).where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
                    .select("doc_id"), "near-copies")
    return docs.join(others, docs["doc_id"].eqNullSafe(others["doc_id"]), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    found = contaminated(docs, landed(spark, base_dir, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths."""
    return pack_sequences(docs)


STAGES = [
    ("language", keep_identified),
    ("lines", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = landed(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
