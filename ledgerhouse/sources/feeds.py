"""The bank's source feeds and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerhouse.session import is_small_single_file
from ledgerhouse.sources.files import Location

# Process backlogs in 256 GB micro-batches. Raise maxFileAge because by default Spark ignores files modified
# more than a week before the latest one, which would silently drop late-arriving data.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30), "maxFileAge": "36500d"}

# Feed locations: either a shared base directory or a mapping of feed name to path.
Sources = str | Mapping[str, str]


@dataclass(frozen=True, eq=False)
class Feed:
    """A Parquet source, stored as a file or directory at `<data_dir>/<stored_as>.parquet`."""

    name: str
    stored_as: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        """The column names in schema order, which is also the tie-breaking order."""
        return self.schema.fieldNames()

    def location(self, sources: Sources) -> str:
        """Return the path to the feed's data."""
        return (
            f"{sources.rstrip('/')}/{self.stored_as}.parquet"
            if isinstance(sources, str)
            else sources[self.name]
        )

    def read(self, spark: SparkSession, sources: Sources) -> DataFrame:
        """Read the feed with its declared schema, matching columns by name.

        Columns missing from a file are read as null, and undeclared columns are ignored.
        """
        path = self.location(sources)
        return self._spread_json(spark.read.schema(self.schema).parquet(path), path)

    def stream(self, spark: SparkSession, sources: Sources) -> DataFrame:
        """Read the feed as a stream that processes each file once."""
        path = self.location(sources)
        reader = spark.readStream.schema(self.schema).options(**STREAM_OPTIONS)
        # The file source only accepts directories and globs, so match a single file with a glob.
        path_or_glob = (
            f"{path[:-1]}[{path[-1]}]" if Location(spark, path).is_file() else path
        )
        return self._spread_json(reader.parquet(path_or_glob), path)

    def _spread_json(self, df: DataFrame, path: str) -> DataFrame:
        """Repartition a small single file of JSON payloads across all cores, as parsing costs far more than reading."""
        spark = df.sparkSession
        if "json_payload" in self.columns and is_small_single_file(spark, path):
            return df.repartition(spark.sparkContext.defaultParallelism, *self.key)
        return df


def _column(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


_COLUMNS = StructType(
    [
        _column("record_date", DateType(), "Day of the delivery or snapshot"),
        _column(
            "tran_id",
            StringType(),
            "The transaction; it comes again when resent or corrected",
        ),
        _column(
            "tran_type", StringType(), "Debit, Credit or a type that the marts ignore"
        ),
        _column("amount", DoubleType(), "Money moved"),
        _column("tran_date", DateType(), "Posting day"),
        _column("cust_id", StringType(), "The customer"),
        _column("cust_no", StringType(), "Customer number, with leading zeros"),
        _column("cust_name", StringType(), "Full name"),
        _column("cust_join_date", DateType(), "Day the customer joined"),
        _column("acct_id", StringType(), "The account"),
        _column("acct_open_date", DateType(), "Day the account was opened"),
        _column("acct_no", StringType(), "Account number"),
        _column("product", StringType(), "Product family"),
        _column("sub_product", StringType(), "Variant of the product"),
        _column("is_actv", StringType(), "Y if the account is active"),
        _column("retail_acct", StringType(), "Y for a retail product"),
        _column("holding_type", StringType(), "Single, Joint or Corporate"),
        _column("file_name", StringType(), "Path of the file that held the line"),
        _column("line_no", LongType(), "Line within the file, from 1"),
        _column("landed_at", TimestampNTZType(), "When the file arrived, in UTC"),
        _column("feed", StringType(), "The feed that the file was delivered for"),
        _column("json_payload", StringType(), "The line as it was sent"),
        _column(
            "resend_no", LongType(), "Which correction of that date's snapshot, from 1"
        ),
    ]
)


def _schema(column_names: str) -> StructType:
    return StructType([_COLUMNS[name] for name in column_names.split()])


TRANSACTIONS = Feed(
    name="transactions",
    stored_as="raw_transactions",
    key=("tran_id",),
    schema=_schema("record_date tran_id acct_id tran_type amount tran_date"),
)
CUSTOMERS = Feed(
    name="customers",
    stored_as="raw_customers",
    key=("cust_id",),
    schema=_schema("cust_id cust_no cust_name record_date cust_join_date"),
)
ACCOUNTS = Feed(
    name="accounts",
    stored_as="raw_accounts",
    key=("acct_id",),
    schema=_schema(
        "acct_id record_date acct_open_date acct_no product sub_product is_actv retail_acct holding_type"
    ),
)
LINKS = Feed(
    name="cust_acct",
    stored_as="raw_cust_acct",
    key=("cust_id", "acct_id"),
    schema=_schema("record_date acct_id cust_id"),
)
MESSAGES = Feed(
    name="transactions_json",
    stored_as="raw_transactions_json",
    key=("file_name", "line_no"),
    schema=_schema("file_name line_no landed_at json_payload"),
)
LANDING_LINES = Feed(
    name="landing_json",
    stored_as="landing_json",
    key=("file_name", "line_no"),
    schema=_schema("file_name line_no landed_at feed json_payload"),
)
CUSTOMER_CORRECTIONS = Feed(
    name="customer_corrections",
    stored_as="customer_corrections",
    key=("cust_id",),
    schema=_schema("cust_id cust_no cust_name record_date cust_join_date resend_no"),
)
BRANCH_CUSTOMERS = Feed(
    name="branch_customers",
    stored_as="branch_customers",
    key=("cust_id",),
    schema=CUSTOMERS.schema,
)

MASTER_FEEDS = (CUSTOMERS, ACCOUNTS, LINKS)
BRONZE_FEEDS = (*MASTER_FEEDS, TRANSACTIONS)
