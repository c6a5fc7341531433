"""Exact duplicates among long documents, found through recipes of chunks.

A text is cut where its own content says so, each distinct chunk gets an
identifier that is checked against the chunk's text, and a document becomes the
ordered list of its chunks' identifiers: its recipe. Documents are equal when
their recipes are, so whole texts are never compared or moved. Only Spark's own
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.storage import landed, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A chunk ends at the first sentence end after 512 characters, at 4,096
# characters where none comes, or with the text.
CHUNK = r"(?s).{512,4096}?[.!?。！？]|.{1,4096}"


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _seeded_hash(seed: int):
    return lambda chunk: F.xxhash64(F.lit(seed), chunk)


def _joined(hashes: list):
    return lambda chunk: F.struct(*(h(chunk).alias(f"h{i}") for i, h in enumerate(hashes)))


def chunk_identifier(texts: DataFrame, hashes=None):
    """A function from a chunk to an identifier that no two chunks of ``texts.text`` share.

    The identifier joins two 64-bit hashes. All chunks are grouped by it and
    their least and greatest texts compared; should two texts share one,
    another hash is added and the check repeated.
    """
    hashes = list(hashes or [_seeded_hash(0), _seeded_hash(1)])
    chunks = texts.select(F.explode(_chunks(F.col("text"))).alias("chunk"))
    while True:
        identify = _joined(hashes)
        shared = (chunks.groupBy(identify(F.col("chunk")).alias("id"))
                  .agg((F.min("chunk") != F.max("chunk")).alias("shared"))
                  .agg(F.count_if("shared")).first()[0])
        if not shared:
            return identify
        hashes = [*hashes, _seeded_hash(len(hashes))]


def exact_duplicates(docs: DataFrame, hashes=None) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    Returns one row per input row: ``doc_id``; ``keep_id``, the document of its
    group that stays (most characters in the original text, then smallest
    ``doc_id``, null counting as smallest); ``group_size``; ``kept``; and
    ``text_sha256`` of the text without white space. Reads ``doc_id`` and
    ``text`` only. A null text counts as empty, and all empty texts form one
    group. Where rows repeat a whole ``doc_id``, all rows of the kept
    ``doc_id`` with the kept length count as kept. An empty table gives no rows.
    """
    original = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", F.length(original).alias("n_chars"),
                        F.regexp_replace(original, WHITE_SPACE, "").alias("text"))
    identify = chunk_identifier(texts, hashes)
    recipes = stored(texts.select("doc_id", "n_chars", F.sha2("text", 256).alias("text_sha256"),
                                  F.transform(_chunks(F.col("text")), identify).alias("recipe")), "recipes")

    # Written out, the groups are a plain side of the join below, so that a
    # group with a large share of all documents can be split among tasks.
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id"))
    groups = stored(recipes.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size")), "groups")
    is_best = F.struct((-F.col("n_chars")).alias("shorter"), "doc_id").eqNullSafe(F.col("best"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", is_best.alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents stay when exact copies go."""
    return exact_duplicates(landed(spark, base_dir, "documents"))
