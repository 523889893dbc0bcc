"""Read and write star schema tables in a relational database using JDBC and standard SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardmart.errors import LoadError
from cardmart.model import DIMENSIONS, FACT, MAX_LENGTH, NULLABLE_FIELDS, TABLES, Table
from cardmart.session import is_local_mode
from cardmart.sources.folders import Folder
from cardmart.sources.scratch import new_scratch_path, stage

URL_SETTING = "spark.cardmart.jdbc.url"
SCHEMA = "dw"
CONNECTIONS = 8
ROWS_PER_TRIP = 10_000
# These databases ignore case or trailing spaces by default, so distinct strings can compare equal.
INEXACT_DATABASES = ("derby", "db2", "mariadb", "mysql", "sqlserver")


class Database:
    """JDBC client for one ``schema`` of the database at ``url``. Other schemas are never modified.

    ``properties`` are Spark JDBC options, such as user, password and driver. Executors read and
    write each table using at most ``connections`` concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        schema: str = SCHEMA,
        connections: int = CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.schema = schema
        self.connections = connections
        self._quoted_schema = '"' + schema.replace('"', '""') + '"'
        self._product = url.removeprefix("jdbc:").partition(":")[0]

    def name_of(self, table: Table) -> str:
        return f"{self._quoted_schema}.{table.name}"

    def recreate(self, *tables: Table) -> None:
        """Drop and recreate the tables without key constraints, creating the schema if needed."""
        existing_tables = self._existing_tables()
        if existing_tables is None:
            setup_statements = [f"CREATE SCHEMA {self._quoted_schema}"]
        else:
            tables_to_drop = (
                table for table in reversed(tables) if table.name in existing_tables
            )
            setup_statements = [
                f"DROP TABLE {self.name_of(table)}" for table in tables_to_drop
            ]
        self.execute(*setup_statements, *map(self.create_statement, tables))

    def create_statement(self, table: Table) -> str:
        # Derby measures string length in UTF-16 code units, and a code point can take two.
        units_per_char = 2 if self._product == "derby" else 1

        def build_column_ddl(column: str, data_type: str) -> str:
            data_type = (
                f"VARCHAR({units_per_char * MAX_LENGTH[column]})"
                if data_type == "string"
                else data_type.upper()
            )
            return f'"{column}" {data_type}' + (
                "" if column in NULLABLE_FIELDS else " NOT NULL"
            )

        columns = ", ".join(
            build_column_ddl(column, data_type)
            for column, data_type in table.columns.items()
        )
        return f"CREATE TABLE {self.name_of(table)} ({columns})"

    def key_statements(self) -> list[str]:
        """Return the DDL for primary keys, foreign keys and unique constraints on natural keys.

        Natural keys with string columns are skipped if the database compares strings inexactly.
        """
        constraints = [(table, f'PRIMARY KEY ("{table.id}")') for table in TABLES]
        for table in DIMENSIONS:
            has_string_key = any(
                table.columns[column] == "string" for column in table.natural_key
            )
            if not (has_string_key and self._product in INEXACT_DATABASES):
                columns = ", ".join(f'"{column}"' for column in table.natural_key)
                constraints.append((table, f"UNIQUE ({columns})"))
            constraints.append(
                (FACT, f'FOREIGN KEY ("{table.id}") REFERENCES {self.name_of(table)}')
            )
        return [
            f"ALTER TABLE {self.name_of(table)} ADD {constraint}"
            for table, constraint in constraints
        ]

    def add_keys(self) -> None:
        """Add the key constraints. Indexing after a bulk load is faster than indexing row by row."""
        self.execute(*self.key_statements())

    def fill(self, table: Table, df: DataFrame) -> None:
        """Insert each row exactly once into an empty table that has no key constraints yet.

        If an executor is lost just after its task commits, Spark retries the task and inserts
        duplicates. All copies of the duplicated rows are then deleted and the rows reinserted.
        """
        expected_count = df.count()
        table_name = self.name_of(table)
        id_col = f'"{table.id}"'
        self._insert(table, df)
        while self._extent(table)[0] > expected_count:
            duplicate_ids_query = f"SELECT {id_col} FROM {table_name} GROUP BY {id_col} HAVING COUNT(*) > 1"
            self.execute(
                f"DELETE FROM {table_name} WHERE {id_col} IN ({duplicate_ids_query})"
            )
            self._insert(table, stage(df.join(self.read(table), table.id, "left_anti")))

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel, partitioned by id range."""
        _, min_id, max_id = self._extent(table)
        # Disable predicate pushdown because databases compare case and trailing spaces differently.
        options = {"fetchsize": str(ROWS_PER_TRIP), "pushDownPredicate": "false"}
        return self.spark.read.jdbc(
            self.url,
            self.name_of(table),
            column=table.id,
            lowerBound=min_id or 0,
            upperBound=(max_id or 0) + self.connections,
            numPartitions=self.connections,
            properties=self.properties | options,
        )

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _insert(self, table: Table, df: DataFrame) -> None:
        options = {
            "batchsize": str(ROWS_PER_TRIP),
            "numPartitions": str(self.connections),
        }
        writer = df.select(*table.columns).write
        writer.jdbc(self.url, self.name_of(table), "append", self.properties | options)

    def _extent(self, table: Table) -> tuple[int, int | None, int | None]:
        """Return the table's row count, minimum id and maximum id."""
        aggregates = (
            f'COUNT(*) AS n, MIN("{table.id}") AS lowest, MAX("{table.id}") AS highest'
        )
        query = f"(SELECT {aggregates} FROM {self.name_of(table)}) extent"
        return tuple(
            self.spark.read.jdbc(self.url, query, properties=self.properties).first()
        )

    def _existing_tables(self) -> set[str] | None:
        """Return the schema's table names in lowercase, or None if the schema does not exist."""

        def collect_names_in_schema(result_set, column: str) -> set[str]:
            names = set()
            while result_set.next():
                if result_set.getString("TABLE_SCHEM") == self.schema:
                    names.add(result_set.getString(column).lower())
            return names

        connection = self._connect()
        try:
            metadata = connection.getMetaData()
            if not collect_names_in_schema(metadata.getSchemas(), "TABLE_SCHEM"):
                return None
            return collect_names_in_schema(
                metadata.getTables(None, self.schema, "%", None), "TABLE_NAME"
            )
        finally:
            connection.close()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        # Unlike DriverManager, the context class loader can find drivers in JARs added to Spark.
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        if driver_class_name := self.properties.get("driver"):
            drivers = [loader.loadClass(driver_class_name).newInstance()]
        else:
            services = java.util.ServiceLoader.load(
                loader.loadClass("java.sql.Driver"), loader
            )
            drivers = services.iterator()
        for driver in drivers:
            if driver.acceptsURL(self.url):
                return driver.connect(self.url, properties)
        raise LoadError(f"There is no JDBC driver for {self._product}")


def configured_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.cardmart.jdbc.url``.

    If unset, fall back to a new database in the scratch folder, using Spark's embedded Derby
    engine. The fallback requires local mode because remote executors cannot connect to it.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(spark, url)
    scheme, _, database_path = Folder(
        spark, new_scratch_path(spark, "database")
    ).location.partition(":")
    if not is_local_mode(spark) or scheme != "file":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", null_stream_method
    )
    return Database(spark, f"jdbc:derby:{database_path};create=true")
