"""Reading the account tables and putting them into their analysed form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Read NaN in every floating-point column as NULL.

    Spark orders NaN above every number, so ``NaN > 70`` is true; analysts
    mean "missing", so NaN becomes NULL before any rule sees it.
    """
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            exprs.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType))
                         .otherwise(c).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def base_accounts(accounts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The account snapshot with exact repeated rows counted once and NaN as NULL.

    Rows that share a customer_id are copies of each other, so when a job
    needs only some ``columns`` the snapshot is projected first and the
    de-duplication runs on those columns: the scan reads and the shuffle
    moves only what the job uses.
    """
    if columns is not None:
        keep = ["customer_id"] + [c for c in columns if c != "customer_id"]
        accounts = accounts.select(*keep)
    return nan_to_null(accounts).distinct()


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts")


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_history")


def account_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_feed")
