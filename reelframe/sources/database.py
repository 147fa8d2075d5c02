"""JDBC source and sink. Executors write to staging tables, which are merged into the targets.

Works with PostgreSQL 15 or later, whose JDBC jar must be on Spark's classpath, and with the
embedded Apache Derby that Spark ships.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from reelframe.plans.staging import new_staging_path
from reelframe.schemas import (
    CATALOG_TABLES,
    FOREIGN_KEYS,
    ID_COLUMNS,
    MAX_LENGTHS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    STRING,
    TIMESTAMP,
    UNIQUE_KEYS,
)
from reelframe.sources.tables import conform_to_schema

URL_SETTING = "spark.reelframe.database.url"
PROGRESS_TABLE = "publish_progress"

_MAX_STAGING_ATTEMPTS = 3


def _quote_identifiers(*names: str) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _join_condition_sql(join_keys: tuple[str, ...]) -> str:
    return " AND ".join(
        f"t.{_quote_identifiers(name)} = s.{_quote_identifiers(name)}"
        for name in join_keys
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


@dataclass(frozen=True)
class Database:
    """A JDBC ``url``, its connection ``properties`` and the limit on concurrent connections."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        jdbc_properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                if not connection.isClosed():
                    connection.rollback()

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def first_column(self, query: str) -> list:
        """Run a query and return its first column. Intended for small result sets."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            values = []
            while result_set.next():
                values.append(result_set.getObject(1))
            return values

    def row_count(self, table: str) -> int:
        return self.first_column(f"SELECT COUNT(*) FROM {table}")[0]

    def read_table(self, table: str) -> DataFrame:
        """Read a catalog table in parallel, range-partitioned on its first primary key column."""
        partition_column = PRIMARY_KEYS[table][0]
        lower_bound, upper_bound = (
            self.first_column(
                f"SELECT {aggregate}({_quote_identifiers(partition_column)}) FROM {table}"
            )[0]
            or 0
            for aggregate in ("MIN", "MAX")
        )
        options = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        df = self.spark.read.jdbc(
            self.url,
            table,
            partition_column,
            lower_bound,
            upper_bound,
            self.connections,
            properties=options,
        )
        return conform_to_schema(df, CATALOG_TABLES[table])

    def _has_table(self, table: str) -> bool:
        with self._connection() as connection:
            name = table.upper() if self._is_derby else table
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), name, None)
                .next()
            )

    def _column_type(self, column: StructField) -> str:
        if column.name in MAX_LENGTHS:
            # Derby measures length in UTF-16 code units, and one character can take two.
            return f"VARCHAR({MAX_LENGTHS[column.name] * (2 if self._is_derby else 1)})"
        if column.dataType == STRING:
            return "CLOB" if self._is_derby else "TEXT"
        return (
            "TIMESTAMP"
            if column.dataType == TIMESTAMP
            else column.dataType.simpleString().upper()
        )

    def create_statement(self, table: str) -> str:
        """Build the DDL for a catalog table, including key constraints and cascading deletes."""
        definitions = []
        for column in CATALOG_TABLES[table]:
            column_clauses = [
                _quote_identifiers(column.name),
                self._column_type(column),
            ]
            if column.name in REQUIRED_COLUMNS[table]:
                column_clauses.append("NOT NULL")
            # Defaults are for direct inserts into the database. Derby's MERGE fails on them.
            if column.name == ID_COLUMNS.get(table) and not self._is_derby:
                column_clauses.append("GENERATED BY DEFAULT AS IDENTITY")
            if column.dataType == TIMESTAMP and not self._is_derby:
                column_clauses.append("DEFAULT CURRENT_TIMESTAMP")
            definitions.append(" ".join(column_clauses))
        definitions.append(f"PRIMARY KEY ({_quote_identifiers(*PRIMARY_KEYS[table])})")
        # Derby ignores trailing spaces in comparisons, so UNIQUE would reject distinct names.
        if table in UNIQUE_KEYS and not self._is_derby:
            definitions.append(f"UNIQUE ({_quote_identifiers(*UNIQUE_KEYS[table])})")
        definitions += [
            f"FOREIGN KEY ({_quote_identifiers(foreign_key.column)}) REFERENCES {foreign_key.parent} ON DELETE CASCADE"
            for foreign_key in FOREIGN_KEYS
            if foreign_key.table == table
        ]
        return f"CREATE TABLE {table} ({', '.join(definitions)})"

    def merge_statement(self, table: str, staging_table: str) -> str:
        """Build the MERGE statement that upserts a staging table into a catalog table."""
        primary_key = PRIMARY_KEYS[table]
        values = {
            column.name: f"CAST(s.{_quote_identifiers(column.name)} AS {self._column_type(column)})"
            for column in CATALOG_TABLES[table]
        }
        updates = ", ".join(
            f"{_quote_identifiers(name)} = {values[name]}"
            for name in values
            if name not in primary_key
        )
        return (
            f"MERGE INTO {table} t USING {staging_table} s ON {_join_condition_sql(primary_key)} "
            + (f"WHEN MATCHED THEN UPDATE SET {updates} " if updates else "")
            + f"WHEN NOT MATCHED THEN INSERT ({_quote_identifiers(*values)}) "
            + f"VALUES ({', '.join(values.values())})"
        )

    def create_absent_tables(self) -> None:
        statements = {table: self.create_statement(table) for table in CATALOG_TABLES}
        statements[PROGRESS_TABLE] = f"""CREATE TABLE {PROGRESS_TABLE} (
            run_id VARCHAR(255) NOT NULL, target VARCHAR(63) NOT NULL, part INT NOT NULL,
            PRIMARY KEY (run_id, target, part))"""
        self.execute(
            *(sql for table, sql in statements.items() if not self._has_table(table))
        )

    def merged_parts(self, run_id: str, table: str) -> set[int]:
        """Return the part numbers that this run has already committed for a table."""
        predicate = f"run_id = {_quote_literal(run_id)} AND target = '{table}'"
        return set(
            self.first_column(f"SELECT part FROM {PROGRESS_TABLE} WHERE {predicate}")
        )

    def _stage(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to the staging table for ``table`` and return the staging table's name."""
        staging_table = f"publish_staging_{table}"
        expected_count = df.count()
        writer = df.repartition(self.connections, *PRIMARY_KEYS[table]).write.mode(
            "overwrite"
        )
        # A task lost just after it commits is retried and writes duplicates, so verify the count.
        for _ in range(_MAX_STAGING_ATTEMPTS):
            writer.jdbc(self.url, staging_table, properties=dict(self.properties))
            if self.row_count(staging_table) == expected_count:
                return staging_table
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows in {staging_table}"
        )

    def delete_rows(self, table: str, keys_df: DataFrame) -> None:
        """Delete the rows whose primary keys are in ``keys_df``, in a single transaction."""
        primary_key = PRIMARY_KEYS[table]
        staging_table = self._stage(table, keys_df.select(*primary_key))
        self.execute(
            f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {_join_condition_sql(primary_key)})",
            f"DROP TABLE {staging_table}",
        )

    def upsert_part(self, run_id: str, table: str, part: int, df: DataFrame) -> None:
        """Upsert rows by primary key and record the part as complete in the same transaction."""
        staging_table = self._stage(table, df)
        self.execute(
            self.merge_statement(table, staging_table),
            f"INSERT INTO {PROGRESS_TABLE} VALUES ({_quote_literal(run_id)}, '{table}', {part})",
            f"DROP TABLE {staging_table}",
        )

    def advance_sequence(self, table: str, high_water_mark: int) -> None:
        """Advance the identity sequence so that generated IDs exceed ``high_water_mark``."""
        if not self._is_derby:
            sequence = f"pg_get_serial_sequence('{table}', '{ID_COLUMNS[table]}')"
            self.execute(
                f"SELECT setval({sequence}, greatest({high_water_mark}, nextval({sequence})))"
            )


def create_embedded_database(spark: SparkSession, database_dir: str) -> Database:
    """Create a local Derby database for test runs. Only the current process can access it."""
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {URL_SETTING}"
        )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{database_dir}.log"
    )
    return Database(spark, f"jdbc:derby:{database_dir};create=true", connections=1)


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.reelframe.database.url``, or a new embedded one if unset."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(spark, url)
    return create_embedded_database(
        spark, new_staging_path(spark, "database").removeprefix("file:")
    )
