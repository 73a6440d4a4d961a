"""Database connection settings and helpers for statements that Spark's JDBC source cannot execute."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.landfall.jdbc."

_EMBEDDED_URL = "jdbc:derby:memory:landfall;create=true"
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_$]*")
_CONNECTION_PROPERTIES = ("user", "password", "driver")
# Maps connection secret keys to JDBC property names.
_SECRET_KEY_TO_PROPERTY = {
    "user_name": "user",
    "password": "password",
    "driver": "driver",
}
_SECRET_PROPERTY_PATTERN = re.compile(r"(?i)user|password|pwd|secret|token")
_URL_SECRET_PATTERN = re.compile(
    r"(?i)(?:user|password|pwd|secret|token)=([^;&]+)|://([^/@]+)@"
)


def validate_identifier(name: str) -> str:
    """Return `name` if it is a valid unquoted SQL identifier, which the database will case-fold."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain SQL identifier")
    return name


@dataclass(frozen=True)
class Database:
    """A database schema. `properties` holds JDBC properties such as user and password, and is omitted from the repr."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_secret(cls, spark: SparkSession, secret: Mapping[str, str]) -> "Database":
        """Build a `Database` from a secret with `src_url`, `schema` and optionally `user_name` and `password`."""
        if missing_keys := [
            key for key in ("src_url", "schema") if not secret.get(key)
        ]:
            raise ValueError(f"the connection lacks {' and '.join(missing_keys)}")
        properties = {
            name: str(secret[key])
            for key, name in _SECRET_KEY_TO_PROPERTY.items()
            if secret.get(key)
        }
        max_connections = int(secret.get("max_connections", cls.max_connections))
        return cls(
            spark, secret["src_url"], secret["schema"], properties, max_connections
        )

    @property
    def vendor(self) -> str:
        """The JDBC URL's subprotocol, such as `postgresql`."""
        return self.url.split(":")[1]

    def qualify(self, table: str) -> str:
        """Return the schema-qualified table name, validated for safe use in SQL."""
        return f"{validate_identifier(self.schema)}.{validate_identifier(table)}"

    def redact(self, text: str) -> str:
        """Mask the JDBC URL and any credentials from the URL or connection properties in `text`."""
        secrets = [
            value
            for name, value in self.properties.items()
            if _SECRET_PROPERTY_PATTERN.search(name)
        ]
        secrets += [
            part
            for match in _URL_SECRET_PATTERN.findall(self.url)
            for part in (match[0], *match[1].split(":"))
        ]
        for secret in sorted(filter(None, [self.url, *secrets]), key=len, reverse=True):
            text = text.replace(secret, "***")
        return text

    def tables(self) -> set[str]:
        """Return the lowercase names of the schema's tables that can be referenced without quoting."""
        with self.transaction() as connection:
            metadata, fold_case = _get_catalog_metadata(connection)
            result_set = metadata.getTables(None, fold_case(self.schema), "%", None)
            names = set()
            while result_set.next():
                schema, name = result_set.getString(
                    "TABLE_SCHEM"
                ), result_set.getString("TABLE_NAME")
                if (schema, name) == (fold_case(self.schema), fold_case(name)):
                    names.add(name.lower())
            return names

    def has_table(self, table: str) -> bool:
        """Return whether the unquoted name `table` resolves to a table in the schema."""
        return table.lower() in self.tables()

    def create_schema(self) -> None:
        """Create the schema if it is missing. No CREATE privilege is required if it already exists."""
        with self.transaction() as connection:
            metadata, fold_case = _get_catalog_metadata(connection)
            if not metadata.getSchemas(None, fold_case(self.schema)).next():
                connection.createStatement().execute(
                    f"CREATE SCHEMA {validate_identifier(self.schema)}"
                )

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self.transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def integers(self, query: str) -> list[tuple[int | None, ...]]:
        """Run a query that yields a few integer aggregates and return its rows."""
        with self.transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            rows = []
            while result_set.next():
                rows.append(
                    tuple(
                        text and int(text)
                        for text in map(result_set.getString, column_indexes)
                    )
                )
            return rows

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a `java.sql.Connection`, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = getattr(jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        try:
            connection = getattr(jvm, "java.sql.DriverManager").getConnection(
                self.url, properties
            )
        except Py4JJavaError as error:
            raise ConnectionError(
                self.redact(error.java_exception.toString())
            ) from None
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            with suppress(Py4JJavaError):
                connection.rollback()
            connection.close()


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by `spark.landfall.jdbc.*`, or an embedded database if no URL is set."""

    def get_setting(name: str) -> str | None:
        return spark.conf.get(SETTING_PREFIX + name, None)

    if not get_setting("url"):
        with embedded_database(spark) as database:
            yield database
        return
    if not get_setting("schema"):
        raise ValueError(
            f"set {SETTING_PREFIX}schema to the schema whose tables may be replaced"
        )
    properties = {
        name: get_setting(name) for name in _CONNECTION_PROPERTIES if get_setting(name)
    }
    max_connections = int(get_setting("maxConnections") or Database.max_connections)
    yield Database(
        spark, get_setting("url"), get_setting("schema"), properties, max_connections
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty schema in this JVM's in-memory Derby database and drop it on exit. Requires local mode."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"executors cannot reach an embedded database; set {SETTING_PREFIX}url"
        )
    system = getattr(spark._jvm, "java.lang.System")
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # Derby escalates row locks to a table lock, so concurrent writers block each other and need a long timeout.
    system.setProperty("derby.locks.waitTimeout", "1800")
    # Disable predicate pushdown because strings are stored as CLOBs, which Derby cannot compare.
    database = Database(
        spark,
        _EMBEDDED_URL,
        f"scratch_{uuid4().hex[:16]}",
        {"pushDownPredicate": "false"},
    )
    database.create_schema()
    try:
        yield database
    finally:
        _drop_tables(database)
        database.execute(f"DROP SCHEMA {database.schema} RESTRICT")


def _drop_tables(database: Database) -> None:
    """Drop a scratch schema's tables in multiple passes, since foreign keys block dropping referenced tables."""
    remaining = database.tables()
    for _ in range(len(remaining)):
        for table in sorted(remaining):
            with suppress(Py4JJavaError):
                database.execute(f"DROP TABLE {database.qualify(table)}")
                remaining.remove(table)


def _get_catalog_metadata(connection) -> tuple:
    """Return the connection's metadata and the database's case-folding function for unquoted identifiers."""
    metadata = connection.getMetaData()
    return metadata, str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
