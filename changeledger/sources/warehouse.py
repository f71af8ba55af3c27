"""A layered warehouse of stored tables and views, published for querying with SQL."""

import threading
import uuid
from contextlib import suppress
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from changeledger.functions.text import sql_literal
from changeledger.runtime import create_scratch_folder
from changeledger.sources.store import Store

RAW = "raw"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
QUALITY = "quality"
REPORTS = "reports"
STORED = "stored"

# Prevents a thread from reading back a view that another thread just published under the same name.
_PUBLISHING = threading.Lock()


class Warehouse:
    """Manages the stores under `root` and their SQL names, namespaced per warehouse by `prefix`.

    A DataFrame can only be registered as a session-scoped temp view, `<layer>_<model>`. Stored
    tables and SQL views get the persistent name `<layer>.<model>`, visible to every session that
    shares the catalog.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix
        self._root = root

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at `root` or, if omitted, a temporary one scoped to the application."""
        return cls(
            spark, root, f"scratch_{uuid.uuid4().hex[:8]}_" if root is None else ""
        )

    @cached_property
    def root(self) -> str:
        return self._root or create_scratch_folder(self.spark, "warehouse")

    def store(self, name: str) -> Store:
        return Store(self.spark, f"{self.root}/{name}")

    def view_name(self, layer: str, model: str) -> str:
        """Return the temp view name, which includes the layer as temp views have no database."""
        return f"{self.prefix}{layer}_{model}"

    def publish_view(self, layer: str, model: str, df: DataFrame) -> DataFrame:
        """Register `df` as a temp view without materializing it."""
        df.createOrReplaceTempView(self.view_name(layer, model))
        return self.read(layer, model)

    def publish_table(self, layer: str, model: str, df: DataFrame) -> DataFrame:
        """Overwrite a stored table and register it as a temp view."""
        store = self.store(layer)
        store.apply(lambda tables: tables.replace(model, df))
        return self.publish_view(layer, model, store.read(model))

    def read(self, layer: str, model: str) -> DataFrame:
        """Read a model that was published in this session."""
        return self.spark.table(self.view_name(layer, model))

    def fresh_session(self) -> SparkSession:
        """Create a session with the same catalog and config but no temp views or cached listings."""
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items() - session.conf.getAll.items():
            # `getOrCreate` also records static configs on a running session, to no effect.
            with suppress(AnalysisException):
                session.conf.set(key, value)
        return session

    def lasting_name(self, layer: str, model: str) -> str:
        """Return the model's qualified catalog name, creating the layer's database if needed."""
        database = f"{self.prefix}{layer}"
        location = f"{self.store(layer).root}/_database"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(location)}"
        )
        return f"{database}.{model}"

    def define_view(self, layer: str, model: str, query: str) -> str:
        """Create or replace a catalog view and return its name."""
        name = self.lasting_name(layer, model)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return name

    def follow(self, store: Store, *table_names: str) -> list[str]:
        """Create persistent views `stored.<table>` over tables in `store` and return their names.

        Each subsequent commit to the store updates all of the views atomically.
        """
        parts_view = self.lasting_name(
            STORED, f"parts_{uuid.uuid5(uuid.NAMESPACE_URL, store.root).hex}"
        )
        store.announce_in(parts_view)
        snapshot = store.tables()
        return [
            self.define_view(STORED, name, snapshot.as_sql(name, parts_view))
            for name in table_names
        ]

    def register(self, layer: str) -> None:
        """Register the layer's tables in the catalog as `<layer>.<model>`.

        Full-refresh tables become external tables and must be re-registered after each build.
        Incremental tables become views that track the store's latest commit.
        """
        store = self.store(layer)
        catalog = self.spark.catalog
        tables = store.tables()
        for model in tables:
            name = self.lasting_name(layer, model)
            location = tables.locations(model)[0]
            table_type = (
                catalog.getTable(name).tableType if catalog.tableExists(name) else None
            )
            if table_type == "VIEW" or not tables.is_plain_folder(model):
                if table_type == "EXTERNAL":
                    self.spark.sql(f"DROP TABLE {name}")
                self.define_view(
                    layer, model, f"SELECT * FROM {self.follow(store, model)[0]}"
                )
            elif table_type:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {sql_literal(location)}"
                )
                catalog.refreshTable(name)
            else:
                catalog.createTable(
                    name, location, "parquet", tables.read(model).schema
                )


def publish_temp_view(layer: str, model: str, df: DataFrame) -> DataFrame:
    """Publish `df` as the temp view `latest_<layer>_<model>` and read it back by name."""
    with _PUBLISHING:
        return Warehouse(df.sparkSession, prefix="latest_").publish_view(
            layer, model, df
        )
