"""Readers for the shop's input tables.

Each table is one Parquet file (or folder) ``<name>.parquet`` in a tables
folder. Readers return lazy DataFrames; Catalyst prunes their columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the raw action log, in their fixed order.
ACTION_COLUMNS = [
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
]

ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]

ACTION_SCHEMA = (
    "date string, user_id bigint, session_id string, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids string, order_product_ids string, pay_category_ids string, "
    "pay_product_ids string, city_id bigint"
)
USER_SCHEMA = "user_id bigint, username string, name string, age int, professional string, gender string"
CITY_SCHEMA = "city_id bigint, city_name string, area string"
PRODUCT_SCHEMA = "product_id bigint, product_name string, extend_info string"
ADS_LOG_SCHEMA = "log_offset bigint, arrival_time timestamp, value string"
TASK_SCHEMA = "task_id string, condition_json string"
BLACKLIST_SCHEMA = "user_id string, banned_at timestamp, reason string"

SCHEMAS = {
    "user_visit_action": ACTION_SCHEMA,
    "user_info": USER_SCHEMA,
    "city_info": CITY_SCHEMA,
    "product_info": PRODUCT_SCHEMA,
    "ads_log": ADS_LOG_SCHEMA,
    "task_conditions": TASK_SCHEMA,
    "ad_blacklist": BLACKLIST_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table and bind it to its fixed schema by column name."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    # Columns already of the right type are taken as they are: a no-op cast
    # would leave an alias behind, and plans that read a table twice (a
    # self-union) could then no longer share one shuffle of it.
    return df.select(*[F.col(n) if stored.get(n) == t else F.col(n).cast(t).alias(n) for n, t in fields])


class ShopTables:
    """The input tables of one tables folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def actions(self) -> DataFrame:
        return self.read("user_visit_action")

    @property
    def users(self) -> DataFrame:
        return self.read("user_info")

    @property
    def cities(self) -> DataFrame:
        return self.read("city_info")

    @property
    def products(self) -> DataFrame:
        return self.read("product_info")

    @property
    def ads_log(self) -> DataFrame:
        return self.read("ads_log")

    @property
    def ads_log_files(self) -> DataFrame:
        """The click log as stored, for questions about its files."""
        return self.spark.read.parquet(table_path(self.tables_dir, "ads_log"))

    @property
    def tasks(self) -> DataFrame:
        return self.read("task_conditions")

    @property
    def blacklist(self) -> DataFrame:
        return self.read("ad_blacklist")
