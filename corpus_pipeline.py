"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema, including any extra columns. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from changeledger.llm.batches import limit_arrow_batch_size
from changeledger.llm.jobs import (
    SOURCE_WEIGHTS,
    read_training_labels,
    build_training_chunks,
)
from changeledger.llm.mixing import resample_documents
from changeledger.llm.near_duplicates import drop_near_duplicates
from changeledger.llm.packing import pack_chunks
from changeledger.llm.quality import drop_low_quality, train_quality
from changeledger.llm.secret_scan import redact_secrets
from changeledger.llm.tables import read_table
from changeledger.runtime import create_scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`.

    Null text is scored as an empty string.
    """
    limit_arrow_batch_size(spark)
    return drop_low_quality(
        docs, train_quality(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate group.

    Texts with no words are never grouped.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples. All rows are kept and nulls stay null."""
    limit_arrow_batch_size(spark)
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights.

    Repeated rows keep their original IDs. Texts with no words are dropped.
    """
    return resample_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token IDs and its position in a packed sequence.

    Each copy of a repeated document is packed independently.
    """
    limit_arrow_batch_size(spark)
    return pack_chunks(build_training_chunks(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet to `output/<stage>`.

    If `output` is omitted, results are written to the shared scratch directory and deleted when
    the application exits.
    """
    output = output or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
