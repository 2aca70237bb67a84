"""Catalog tables and views that reporting tools can query by name."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.functions.text import quote_identifier, sql_string
from lotbook.schemas import SCHEMAS, WAREHOUSE_TABLES
from lotbook.sources.files import join_path, qualify_path
from lotbook.sources.tables import table_path


class Database:
    """A database of external Parquet tables in the session catalog."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self._spark = spark
        self._name = name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {sql_string(qualify_path(spark, folder))}"
        )

    @classmethod
    def of_warehouse(
        cls, spark: SparkSession, name: str, warehouse_dir: str
    ) -> "Database":
        """Return a warehouse's database. It has its own folder, so dropping it does not delete the loaded data."""
        return cls(spark, name, join_path(warehouse_dir, "database"))

    def name_of(self, table: str) -> str:
        """Return the quoted, fully qualified name of a table or view."""
        return quote_identifier(self._name, table)

    def read(self, table: str) -> DataFrame:
        """Read the current contents of a table or view."""
        return self._spark.table(self.name_of(table))

    def attach(self, table: str, data_dir: str) -> None:
        """Point a table at its data in ``data_dir``, creating it with its declared schema if needed."""
        name = self.name_of(table)
        columns = SCHEMAS[table].toDDL()
        location = sql_string(qualify_path(self._spark, table_path(data_dir, table)))
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {location}"
        )
        self._spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        self._spark.catalog.refreshTable(name)

    def attach_load(self, load_dir: str) -> None:
        """Point all three tables at ``load_dir``. If interrupted, call again to complete the switch."""
        for table in WAREHOUSE_TABLES:
            self.attach(table, load_dir)

    def publish(self, view: str, query: str) -> None:
        """Create or replace a view. Its query is re-evaluated on every read."""
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(view)} AS {query}")
