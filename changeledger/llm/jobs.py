"""Jobs that apply each operator, with production settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.functions.columns import alias_columns
from changeledger.llm.batches import limit_arrow_batch_size
from changeledger.llm.mixing import compute_source_mix
from changeledger.llm.near_duplicates import near_duplicates
from changeledger.llm.packing import chunk_documents, pack_chunks
from changeledger.llm.quality import score_quality, train_quality
from changeledger.llm.secret_scan import BASE_PATTERNS, scan_secrets
from changeledger.llm.tables import read_table
from changeledger.llm.token_files import read_token_files, write_token_files
from changeledger.llm.tokens import Encoder, tokenizer_path
from changeledger.llm.top_k import quantize, top_k
from changeledger.llm.toxicity import SEED_WORDS, score_toxicity, train_toxicity
from changeledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from changeledger.llm.winnowing import format_fingerprint, fingerprint_documents
from changeledger.runtime import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2

# Default URL rules as (verdict, host, path), used when no rules table is provided.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def is_held_out() -> Column:
    """Flag the one in five document ids whose labels are held out of training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    encoder = Encoder(tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return chunk_documents(docs, encoder, PACKING_END_ID)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicates(read_documents(spark, data_dir))


def run_url_filter(
    spark: SparkSession, data_dir: str, rules: str | None = None
) -> DataFrame:
    """Allow or block each page by the longest matching rule; `rules` is a Parquet table path."""
    if rules is None:
        default_rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
        rules_df = (
            spark.range(1)
            .select(F.inline(default_rules))
            .toDF("verdict", "host", "path")
        )
    else:
        rules_df = spark.read.parquet(rules)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules_df).drop("url")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List full secret matches per document as `kind:start:end`, with counts by kind and status."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda x: F.concat_ws(":", x.kind, x.start, x.end))
        return F.array_join(spans, ",")

    def count_matches(field: str, value: str) -> Column:
        matches = F.filter("secrets", lambda x: x[field] == value)
        return F.size(matches).cast("long").alias(f"n_{value}")

    base_matches = F.filter("secrets", lambda x: x.kind.isin(*BASE_PATTERNS))
    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(count_matches("kind", kind) for kind in BASE_PATTERNS),
        *alias_columns(
            base_sha256=F.sha2(format_spans(base_matches), 256),
            spans=format_spans(F.col("secrets")),
        ),
        *(
            count_matches("status", status)
            for status in ("live", "shared", "placeholder", "example")
        ),
    )


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents and return overall and per-category probabilities."""
    docs = read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id",
        "is_toxic",
        F.col("toxicity.toxic").alias("score"),
        *(f"toxicity.{category}" for category in SEED_WORDS),
        is_held_out().alias("held_out"),
    )


def run_top_k(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` inner products for each vector whose id is divisible by `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def run_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return each chunk's position."""
    chunks = build_training_chunks(read_documents(spark, data_dir), tokenizer_dir)
    return pack_chunks(chunks.drop("ids"))


def run_token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as Huffman-coded shards and read them back to build a document index."""
    path = output or f"{create_scratch_folder(spark, 'tokens')}/shards"
    encoder = Encoder(tokenizer_path(FILE_TOKENIZER, tokenizer_dir))
    write_token_files(read_documents(spark, data_dir), path, encoder, FILE_END_ID)
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint using winnowing."""
    fingerprints_df = fingerprint_documents(read_documents(spark, data_dir))
    return fingerprints_df.select(
        "doc_id", format_fingerprint("marks").alias("fingerprint")
    )


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    scored_df = score_quality(
        docs, train_quality(docs, read_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def run_source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized source mix."""
    return compute_source_mix(
        read_documents(spark, data_dir), SOURCE_WEIGHTS, seed=seed
    )
