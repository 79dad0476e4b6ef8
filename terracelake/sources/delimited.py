r"""Read and write delimited text with lossless round trips.

Records end with a line feed and fields are quoted per RFC 4180. Null is written as ``\N`` to distinguish it from an
empty string. Strings that look like the null marker are escaped with a backslash on write and unescaped on read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so cap their size to limit how much a single task reads.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}


def write_delimited(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    delimiter: str = ",",
    header: bool = True,
    quote_all: bool = False,
) -> None:
    """Append ``rows`` to ``path`` as new delimited files."""
    writer = _rewrite_null_markers(
        rows, r"\A(\\+N)\z", r"\\$1", partition_by
    ).write.mode("append")
    writer.partitionBy(*partition_by).options(
        **_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path, sep=delimiter, header=header, quoteAll=quote_all)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
    delimiter: str = ",",
    header: bool = True,
    subfolder: str = "",
) -> DataFrame:
    """Read ``path``, or list and read only the partition ``subfolder``. A malformed record fails the job."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, basePath=path)
    df = reader.csv(
        f"{path}/{subfolder}",
        sep=delimiter,
        header=header,
        multiLine=True,
        mode="FAILFAST",
    )
    return _rewrite_null_markers(df, r"\A\\(\\+N)\z", "$1", partition_by)


def _rewrite_null_markers(
    rows: DataFrame, pattern: str, replacement: str, skip_cols: Sequence[str]
) -> DataFrame:
    string_cols = {
        name: col(name)
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in skip_cols
    }
    return rows.withColumns(
        {
            name: when(
                column.endswith(r"\N"), regexp_replace(column, pattern, replacement)
            ).otherwise(column)
            for name, column in string_cols.items()
        }
    )
