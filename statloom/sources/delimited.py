"""Read and write comma-, tab- and space-separated files."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from statloom.functions.columns import quoted

# RFC 4180 quoting, preserving leading and trailing whitespace.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None,
    *,
    header: bool = True,
    separator: str = ",",
    line_breaks: bool = False,
    by_name: bool = True,
    unparsed_column: str | None = None,
) -> DataFrame:
    """Read delimited files with an explicit schema, or with all columns as strings if ``schema`` is None.

    Empty values and values of the wrong type become null. By default each line is one row, so large
    files are splittable and an unbalanced quote corrupts only its own line. ``line_breaks`` allows
    multiline quoted values, but each file is then read by a single task. ``unparsed_column`` names a
    string column in the schema that holds the raw text of corrupt records.

    Schema columns are matched to the header by name, in any order, and extra columns are ignored. An
    unnamed first field maps to the first schema column. Missing columns or inconsistent headers across
    files raise an error. If ``by_name`` is false, columns are matched by position instead.
    """
    reader = spark.read.options(
        **DIALECT, header=header, sep=separator, multiLine=line_breaks
    )
    if (
        schema is None
        or not (header and by_name)
        or not (header_names := reader.csv(path).columns)
    ):
        return reader.csv(
            path, schema=schema, columnNameOfCorruptRecord=unparsed_column
        )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header_names = [
        "" if name == f"_c{i}" else name.lower() for i, name in enumerate(header_names)
    ]
    header_names += [unparsed_column.lower()] if unparsed_column else []
    source_columns = [
        name.lower() if i or name.lower() in header_names else ""
        for i, name in enumerate(schema.names)
    ]
    if missing := [
        name
        for name, source in zip(schema.names, source_columns)
        if source not in header_names
    ]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    column_types = {
        source: field.dataType for source, field in zip(source_columns, schema)
    }
    file_schema = StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in header_names
        ]
    )
    df = reader.csv(
        path,
        schema=file_schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=unparsed_column,
    )
    return df.select(*map(quoted, source_columns)).toDF(*schema.names)


def delimited_writer(
    df: DataFrame, *, header: bool = True, separator: str = ","
) -> DataFrameWriter:
    """Return a writer whose output round-trips through :func:`read_delimited` with ``line_breaks=True``."""
    return df.write.format("csv").options(**DIALECT, header=header, sep=separator)
