"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from wingweather import schemas
from wingweather.sources.tables import create_empty_df

# Session configs with this prefix are passed as JDBC options: `url`, `user`, `password`, etc.
SETTING_PREFIX = "spark.wingweather.jdbc."

_MAX_WRITE_ATTEMPTS = 3
# Dialects, as named in the JDBC URL, whose floating-point columns reject NaN and infinity.
_FINITE_ONLY_DIALECTS = {"db2", "derby", "mariadb", "mysql", "oracle", "sqlserver"}


class Database:
    """Reads and writes the tables of one `schema`, with at most `connections` open at a time.

    Spark commits each partition separately, so a task retried after an executor failure can write
    duplicate rows. Rows are therefore written to a staging table, validated by row count, and
    moved to the target table in a single transaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        schema: str = "raw",
        connections: int = 8,
    ):
        if not (schema.isascii() and schema.isidentifier()):
            raise ValueError(f"{schema!r} is not a plain schema name.")
        self.spark = spark
        self.schema = schema
        self.connections = connections
        self._kind = options["url"].split(":")[1]
        self._connection_options = {
            k: v for k, v in options.items() if k not in ("url", "driver")
        }
        self._has_schema = False
        self.options = {
            "preferTimestampNTZ": "true",
            "batchsize": "5000",
            "fetchsize": "5000",
            "numPartitions": str(connections),
            **options,
        }

    @classmethod
    def configured(cls, spark: SparkSession, schema: str = "raw") -> Database:
        """Create a `Database` from the session's JDBC configs.

        A local session without a URL gets a new in-memory Derby database for experimentation.
        Other processes cannot access it, so the URL is required on a cluster.
        """
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" in options:
            return cls(spark, options, schema)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SETTING_PREFIX}url to a database that all executors can reach."
            )
        # Disable Derby logging, which would leave a log file in the working directory.
        log_property = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        spark._jvm.System.setProperty(*log_property)
        url = f"jdbc:derby:memory:wingweather{uuid4().hex};create=true"
        return cls(spark, {"url": url}, schema)

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def create(self, table: str, table_schema: StructType) -> None:
        """Create the table and its database schema if they do not exist."""
        self._save(create_empty_df(self.spark, table_schema), table, "ignore")

    def query(self, sql: str) -> DataFrame:
        """Push `sql` down to the database and return the result. Double-quote column names."""
        return self.spark.read.load(format="jdbc", query=sql, **self.options)

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the numeric column `split_by`."""
        name = self.qualified(table)
        bounds_sql = (
            f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {name}'
        )
        low, high = (
            _to_partition_bound(value) for value in self.query(bounds_sql).first()
        )
        range_opts = {
            "partitionColumn": split_by,
            "lowerBound": low,
            "upperBound": max(low, high),
        }
        return self.spark.read.load(
            format="jdbc", dbtable=name, **self.options, **range_opts
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Recreate the table from `df`, which is evaluated twice. A failure keeps the old table."""
        staging = self._staged(table, df)
        self.create(table, df.schema)
        rename = (
            "RENAME TABLE {} TO {}"
            if self._kind == "derby"
            else "ALTER TABLE {} RENAME TO {}"
        )
        self._execute(
            f"DROP TABLE {self.qualified(table)}", rename.format(staging, table)
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` atomically. Missing columns are filled with null."""
        self.append_together({table: df})

    def append_together(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Append to multiple tables in a single transaction."""
        statements = []
        for table, df in dfs_by_table.items():
            staging = self._staged(table, df)
            columns = ", ".join(f'"{c}"' for c in df.columns)
            insert = f"INSERT INTO {self.qualified(table)} ({columns}) SELECT * FROM {staging}"
            statements += [insert, f"DROP TABLE {staging}"]
        self._execute(*statements)

    def _staged(self, table: str, df: DataFrame) -> str:
        expected = df.count()
        staging = f"{table}_incoming"
        if self._kind in _FINITE_ONLY_DIALECTS:
            df = df.selectExpr([_non_finite_to_null_sql(field) for field in df.schema])
        for _ in range(_MAX_WRITE_ATTEMPTS):
            self._save(df.repartition(self.connections), staging, "overwrite")
            count_df = self.query(
                f"SELECT COUNT(*) AS total FROM {self.qualified(staging)}"
            )
            if count_df.first()[0] == expected:
                return self.qualified(staging)
        raise RuntimeError(
            f"{staging} does not hold the {expected} rows that were written to it."
        )

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        def write_jdbc(output_df: DataFrame, save_mode: str) -> None:
            writer = output_df.write.format("jdbc").mode(save_mode)
            writer.options(**self.options, dbtable=self.qualified(table)).save()

        if not self._has_schema:
            # Attempting a write first also makes Spark register the JDBC driver for `_execute`.
            try:
                write_jdbc(df.limit(0), "ignore")
            except (Py4JJavaError, PySparkException):
                self._execute(f"CREATE SCHEMA {self.schema}")
            self._has_schema = True
        write_jdbc(df, mode)

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._connection_options.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                for statement in statements:
                    conn.createStatement().executeUpdate(statement)
                conn.commit()
            finally:
                conn.rollback()


def _to_partition_bound(value: float | None) -> int:
    """Convert to a JDBC partition bound. Bounds do not filter rows, so any number is safe."""
    return int(value) if value is not None and abs(value) < 2**63 else 0


def _non_finite_to_null_sql(field: StructField) -> str:
    name = field.name
    if field.dataType != schemas.DOUBLE:
        return name
    return f"if(abs({name}) < double('Infinity'), {name}, NULL) AS {name}"
