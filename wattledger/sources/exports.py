"""Exports for downstream tools: newline-delimited JSON, CSV and SQL catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattledger.schemas import RECORD_COLUMNS, RECORD_FIELDS
from wattledger.sources.commits import CommitFolder
from wattledger.sources.filesystem import Location

TABLE_COMMENT = "Curated energy and data-centre invoices"

# Use RFC 4180 quoting and preserve whitespace in values.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_json(df: DataFrame, folder: str) -> str:
    """Write newline-delimited JSON, including null fields, as the folder's next commit and return its path."""
    return CommitFolder(df.sparkSession, folder).commit(
        df.write.format("json").option("ignoreNullFields", "false")
    )


def write_records(invoices_df: DataFrame, folder: str) -> str:
    """Write only the record columns with :func:`write_json`."""
    return write_json(invoices_df.select(*RECORD_COLUMNS), folder)


def write_csv(df: DataFrame, folder: str) -> str:
    """Write CSV as the folder's next commit and return its path. Sort order is preserved across part files."""
    return CommitFolder(df.sparkSession, folder).commit(
        df.write.format("csv").options(**CSV_OPTIONS)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv`, including multiline values."""
    return spark.read.schema(schema).options(multiLine="true", **CSV_OPTIONS).csv(path)


def register_records(
    spark: SparkSession, path: str, database: str, table: str, database_folder: str
) -> str:
    """Point an external catalog table at a folder of records, creating it if needed, and return its qualified name."""
    database_name = _quote_identifier(database)
    qualified_name = f"{database_name}.{_quote_identifier(table)}"
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).description != TABLE_COMMENT
    ):
        raise ValueError(
            f"The table {qualified_name} exists and holds something else; publish under another name."
        )
    # Use absolute URIs because the catalog resolves relative paths against its warehouse directory.
    location, database_location = (
        _quote_string_literal(Location(spark, folder).address())
        for folder in (path, database_folder)
    )
    columns_ddl = ", ".join(
        f"{column} {dtype} COMMENT {_quote_string_literal(comment)}"
        for column, dtype, comment in RECORD_FIELDS
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database_name} LOCATION {database_location}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING json OPTIONS (mode 'FAILFAST') "
        f"COMMENT {_quote_string_literal(TABLE_COMMENT)} LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
    spark.catalog.refreshTable(qualified_name)
    return qualified_name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
