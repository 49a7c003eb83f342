"""Build DataFrames and Parquet tables from hand-written rows. Omitted columns default to null."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from musterbook.schemas import TABLE_SCHEMAS, to_ddl

AS_OF = date(2024, 3, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def make_account(username, **columns):
    """Build an account mirror row that is active and not deleted by default."""
    return {
        "username": username,
        "is_deleted": False,
        "is_active": True,
        "counter": 0,
        **columns,
    }


def entry(seq, key, changed="20240326120000.0Z", control="512", exported=None, **attrs):
    """Build a directory entry that is valid and enabled by default."""
    return {
        "seq": seq,
        "entry_key": key,
        "attrs": {"whenChanged": changed, "userAccountControl": control, **attrs},
        "exported_at": exported or datetime(2024, 3, 30, 6),
    }


def _to_arrow(table_name, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        _to_arrow(table_name, rows), to_ddl(TABLE_SCHEMAS[table_name])
    )


def append_to_table(folder, table_name, rows):
    """Append rows to a table in ``folder`` as a new Parquet part file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(_to_arrow(table_name, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(folder, **tables):
    """Write all tables to ``folder`` and return its path. Omitted tables get no rows."""
    for table_name in TABLE_SCHEMAS:
        append_to_table(folder, table_name, tables.get(table_name, []))
    return str(folder)


def collect_tuples(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_by_key(df, key="username"):
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key
