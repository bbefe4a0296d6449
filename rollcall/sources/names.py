"""Catalog views that let any session query stored tables in plain SQL, without this library."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.files import HadoopPath
from rollcall.sources.versioned import VersionedTable


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the schema in the session's catalog if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {{location}}",
        location=location,
    )


def create_view(spark: SparkSession, schema: str, name: str, query: str) -> None:
    """Create or update a view. Its files are listed on every query, so readers never need to refresh it."""
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {_quote_identifier(schema)}.{_quote_identifier(name)} AS {query}"
    )
    spark.sql(
        f"ALTER VIEW {_quote_identifier(schema)}.{_quote_identifier(name)} AS {query}"
    )


def folder_query(df: DataFrame, path: str) -> str:
    """Build a query over the existing and future Parquet files in ``path``, from which ``df`` was read."""
    source = _files([HadoopPath(df.sparkSession, path).qualified()])
    return f"SELECT * FROM {source}" if df.inputFiles() else _empty_query(df)


def version_query(df: DataFrame, table: VersionedTable, version: int) -> str:
    """Build a query that selects the columns of ``df`` from ``table`` as of ``version``."""
    paths = table.folders(version)
    columns = ", ".join(df.columns)
    keys = ", ".join(table.keys)
    if len(paths) < 2:
        return f"SELECT {columns} FROM {_files(paths)}" if paths else _empty_query(df)
    base = _files(paths[:1])
    changes = _files(paths[1:])
    return f"""
        SELECT {columns} FROM {base} ANTI JOIN {changes} USING ({keys})
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY _version DESC) AS _age FROM {changes})
        WHERE _age = 1
    """


def _files(paths: Sequence[str]) -> str:
    names = ",".join(map(posixpath.basename, paths))
    return "parquet." + _quote_identifier(
        f"{posixpath.dirname(paths[0])}/{{{names}}}" if paths[1:] else paths[0]
    )


def _empty_query(df: DataFrame) -> str:
    return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in df.dtypes)} WHERE false"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
