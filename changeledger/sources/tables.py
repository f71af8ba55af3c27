"""Read the input tables with their declared schemas, without schema inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from changeledger.feeds import EXTRACTED_AT, FEEDS, LSN, Feed
from changeledger.functions.text import CSV_RECORD, parse_csv_fields, is_full_match
from changeledger.sources.csv_records import read_lines, split_records

RawFeeds = dict[Feed, DataFrame]

LANDED_RECORDS_SCHEMA = (
    "record_id bigint, feed string, file_name string, record_no int, record_text string"
)
FX_RATES_SCHEMA = "rate_date date, currency string, rate_to_gbp decimal(16,8), published_at timestamp_ntz"

# CSV dialect of feed files: header row, doubled quotes, untrimmed text and timezone-naive timestamps.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


class SchemaMismatch(ValueError):
    """Raised when a declared feed column is missing or has a different type."""


def feed_path(data_dir: str, feed: Feed) -> str:
    return f"{data_dir}/{feed.table}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return spark.read.schema(feed.schema).parquet(feed_path(data_dir, feed))


def read_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[DataFrame]:
    return [read_feed(spark, data_dir, feed) for feed in feeds]


def read_raw(
    spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...] = FEEDS
) -> RawFeeds:
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds}


def read_verified_raw(spark: SparkSession, data_dir: str) -> RawFeeds:
    """Read all feeds after validating their files against the declared schemas.

    Without validation, a column dropped upstream would silently be read as null.
    """
    for feed in FEEDS:
        verify_schema(spark.read.parquet(feed_path(data_dir, feed)), feed)
    return read_raw(spark, data_dir)


def verify_schema(df: DataFrame, feed: Feed) -> None:
    actual_types = dict(df.dtypes)
    expected_types = {
        column.name: column.dataType.simpleString() for column in feed.schema
    }
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaMismatch(f"{feed.table}: {'; '.join(errors)}")


def read_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LANDED_RECORDS_SCHEMA).parquet(
        f"{data_dir}/landed_records.parquet"
    )


def read_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FX_RATES_SCHEMA).parquet(f"{data_dir}/fx_rates.parquet")


def read_csv_feed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    has_lsn: bool = True,
    has_line_breaks: bool = True,
) -> DataFrame:
    """Read a trusted CSV export with multiple tasks per file, failing on a bad header or value.

    Empty fields are read as null. If there are no multiline fields, `has_line_breaks=False` avoids
    the shuffle that finds record boundaries. If the export has no LSN, a hash of each version's
    content is used instead, which breaks ties deterministically but not in log order.
    """
    schema = StructType([c for c in feed.schema if has_lsn or c.name != LSN])
    if has_line_breaks:
        df = _typed_records(split_records(read_lines(spark.read, path)), schema)
    else:
        reader = spark.read.options(**_CSV_OPTIONS)
        df = reader.csv(path, schema, enforceSchema=False, mode="FAILFAST")
    if has_lsn:
        return df
    content = F.struct(*(name for name in df.columns if name != EXTRACTED_AT))
    return df.withColumn(LSN, F.xxhash64(F.to_json(content)))


def write_csv_feed(df: DataFrame, path: str) -> None:
    """Export `df` to a new folder, in the CSV dialect that `read_csv_feed` reads."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def _typed_records(records: DataFrame, schema: StructType) -> DataFrame:
    def raise_record_error(message: str) -> Column:
        return F.raise_error(
            F.format_string(f"{message}: record %d of %s", "record_no", "path")
        )

    text = F.col("record_text")
    fields = F.col("fields")
    is_header = F.col("record_no") == 1
    expected_header = F.lit(schema.fieldNames())
    is_well_formed = is_full_match(text, CSV_RECORD) & (F.size(fields) == len(schema))
    validated_fields = (
        F.when(
            is_header,
            F.when(fields != expected_header, raise_record_error("unexpected header")),
        )
        .when(is_well_formed, F.array(fields))
        .when(text != "", raise_record_error("MALFORMED_RECORD"))
    )
    # The explode drops headers and blank lines, and avoids repeating the split for each column.
    values_df = records.withColumn("fields", parse_csv_fields(text)).select(
        F.explode(validated_fields).alias("row")
    )

    def cast_or_raise(value: Column, column: StructField) -> Column:
        cast_error = F.raise_error(
            F.concat(F.lit(f"MALFORMED_VALUE in {column.name}: "), value)
        )
        converted = F.coalesce(
            value.try_cast(column.dataType), F.when(value.isNotNull(), cast_error)
        )
        return converted.alias(column.name)

    return values_df.select(
        *(cast_or_raise(F.col("row")[i], column) for i, column in enumerate(schema))
    )
