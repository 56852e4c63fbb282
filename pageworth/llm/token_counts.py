"""Token counts with a cache keyed by content and tokenizer version.

Texts are known by their SHA-256 digest.  Counts that the cache holds for the
same tokenizer are joined; only the distinct texts that it lacks are encoded,
and their counts are appended, so a second run over grown data pays for the new
texts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.llm.common import whole_text
from pageworth.llm.tokens import kept_in_worker, read_tokenizer, token_counter, tokenizer_version
from pageworth.session import stored

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
#: Texts encoded at once.
ENCODE_ROWS = 500
#: New texts are few where they are fewer than one in so many.
FEW_NEW = 20


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """The stored counts of one tokenizer version; none where the cache does not exist yet."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    # a job that was stopped and run again may have appended the same counts twice
    return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))


def encode_counts(texts: DataFrame, definition: str) -> DataFrame:
    """digest and n_tokens of the rows (digest, text)."""
    version = tokenizer_version(definition)
    sent = texts.sparkSession.sparkContext.broadcast(definition)  # a tokenizer file, a few megabytes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = kept_in_worker(f"count_{version}", lambda: token_counter(sent.value))
        for batch in batches:
            for start in range(0, batch.num_rows, ENCODE_ROWS):
                part = batch.slice(start, ENCODE_ROWS)
                counts = count(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(encode, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 2048) -> DataFrame:
    """Token count of every whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is
    the path of a tokenizer file, ``cache`` a folder that all executors share;
    new counts are appended to it.  A null text counts as empty.  Repeated rows
    are returned as often as they occur.  Returns doc_id, n_bytes, n_tokens,
    over_limit.
    """
    spark, definition = docs.sparkSession, read_tokenizer(tokenizer)
    version = tokenizer_version(definition)
    digest = F.unhex(F.sha2(F.encode(whole_text(), "UTF-8"), 256))
    rows = stored(docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
                              digest.alias("digest")), "text-digests")
    known = cached_counts(spark, cache, version)
    # one document stands for all with its text; where the id is null or repeats, the digest still decides
    missing = stored(rows.join(known, "digest", "left_anti").groupBy("digest").agg(F.min("doc_id").alias("_first")),
                     "missing-counts")
    # where many texts are new, all texts meet their ids in one shuffle; few new ones may go to the texts instead
    many = missing.count() * FEW_NEW > rows.count()
    texts = (docs.select("doc_id", whole_text().alias("text"))
             .join(missing.hint("merge") if many else missing, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
             .withColumn("digest", F.unhex(F.sha2(F.encode("text", "UTF-8"), 256))))
    encode_counts(texts, definition).withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache)
    return (rows.join(cached_counts(spark, cache, version), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
