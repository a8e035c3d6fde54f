"""Read delivered CSV files with differing headers into one DataFrame of the twelve raw fields.

Spark's CSV source applies one header to all files. This module instead maps each file's header to an array of
field positions, so a single query plan handles any number of files and layouts. All fields are read as strings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallystar.functions.constants import constant_array
from tallystar.operators.joins import lookup_join
from tallystar.operators.numbering import add_row_numbers
from tallystar.operators.top import top_rows
from tallystar.schema import TEXT, schema_of
from tallystar.sources.csv_tables import CSV_DIALECT
from tallystar.sources.fields import FIELD_HEADERS
from tallystar.sources.scratch import materialize

# Quoting only begins at the start of a field. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE = rf"(?:\A\uFEFF)?+({_RECORD})(?:\r?\n)*+"
_FIELD_CONTENT = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)'
_OPEN_QUOTE = r'(?:"[^"]*+")*+"[^"]*+\z'
_UNFINISHED_HEADER = rf"\A\uFEFF?+(?:(?!{_OPEN_QUOTE}){_FIELD},)*+{_OPEN_QUOTE}"

# Initial number of lines to read for a header, and the growth factor while any header is still incomplete.
_HEADER_LINES = 8

# Records from files above this size are repartitioned so that their fields are parsed in parallel.
LARGE_CONTENT_BYTES = 2**20


@dataclass(frozen=True)
class CsvFiles:
    """A listing of CSV files and their parsed records.

    ``files`` has the ``file_no`` and ``file_name`` of every file, including empty ones.
    ``records`` has ``file_no``, a ``record_no`` that increases within each file, and the raw fields.
    """

    files: DataFrame
    records: DataFrame

    def as_one_export(self) -> DataFrame:
        """Materialize the records as a single raw export whose ``row_no`` sorts by file, then by record."""
        return materialize(
            self.records.select(
                F.struct("file_no", "record_no").alias("row_no"), *FIELD_HEADERS
            )
        )


def _split_fields(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes. Inner quotes remain escaped."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_CONTENT))


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def with_header_mapping(files: DataFrame) -> DataFrame:
    """Parse the header in ``content`` and add ``header_names`` and ``field_nos`` for the twelve fields.

    Headers must match exactly. A duplicate header resolves to its last column, and missing fields map to null.
    """
    header = F.transform(
        _split_fields(F.regexp_extract("content", _LINE, 1)), _unescape_quotes
    )
    candidates = constant_array(FIELD_HEADERS.values(), ArrayType(TEXT))
    names = F.transform(
        candidates, lambda aliases: F.get(F.array_intersect(aliases, "header"), 0)
    )
    positions = F.transform(
        "header_names",
        lambda name: (
            F.size("header") + 1 - F.array_position(F.reverse("header"), name)
        ),
    )
    return (
        files.withColumn("header", header)
        .withColumn("header_names", names)
        .withColumn("field_nos", positions.cast("array<int>"))
    )


def _select_mapped_fields(
    records: DataFrame, decode: Callable[[Column], Column] = lambda text: text
) -> DataFrame:
    # Index outside the lambda; otherwise Spark would split the record again for every field.
    mapped_values = F.array(
        *(F.get("fields", F.get("field_nos", i) - 1) for i in range(len(FIELD_HEADERS)))
    )
    fields = [F.get("chosen", i).alias(name) for i, name in enumerate(FIELD_HEADERS)]
    return records.withColumn("chosen", F.transform(mapped_values, decode)).select(
        "file_no", "record_no", *fields
    )


def _split_records(files: DataFrame) -> DataFrame:
    lines = F.regexp_extract_all("content", F.lit(rf"(?!\z){_LINE}"))
    return (
        with_header_mapping(files)
        .select(
            "file_no", "field_nos", F.posexplode(lines).alias("record_no", "record")
        )
        .filter(F.col("record_no") > 0)
    )


def parse_csv_contents(
    files: DataFrame, large_file_bytes: int = LARGE_CONTENT_BYTES
) -> CsvFiles:
    """Parse a DataFrame with one whole CSV file per row. ``record_no`` is consecutive and starts at 1."""
    is_large = F.octet_length("content") > large_file_bytes
    large_file_records = _split_records(files.filter(is_large)).repartition(
        "file_no", "record_no"
    )
    records = _split_records(files.filter(~is_large)).unionByName(large_file_records)
    columns = {
        "record_no": F.col("record_no").cast("long"),
        "fields": _split_fields(F.col("record")),
    }
    return CsvFiles(
        files.select("file_no", "file_name"),
        _select_mapped_fields(records.withColumns(columns), _unescape_quotes),
    )


def find_files_without_records(files: DataFrame) -> DataFrame:
    """Return the files whose ``content`` has at most a header and empty lines."""
    return files.filter(F.col("content").rlike(rf"\A{_LINE}\z"))


def read_csv_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    line_breaks: bool = True,
    first_file_no: int = 1,
) -> CsvFiles:
    """Read CSV files of any size, or a directory of them, and number the files in name order.

    ``line_breaks`` allows multiline quoted values, which requires each file to be read by a single task.
    When it is disabled, Spark can split large files across tasks.
    """
    lines = spark.read.text(paths, lineSep="\n")
    files = _list_numbered_files(lines, first_file_no)
    mappings = with_header_mapping(
        lookup_join(_read_header_lines(lines), files, ["file_name"])
    )
    headers = materialize(
        mappings.select(
            "file_name", "file_no", "field_nos", F.size("header").alias("width")
        )
    )
    columns = [
        f"_c{i}" for i in range(max(headers.agg(F.max("width")).first()[0] or 0, 2))
    ]
    reader = spark.read.schema(schema_of(**dict.fromkeys(columns, TEXT)))
    records = (
        reader.options(**CSV_DIALECT, multiLine=line_breaks)
        .csv(paths)
        .select(
            "_metadata.file_name",
            _position_in_file().alias("record_no"),
            F.array(*columns).alias("fields"),
        )
        # An empty line ending in CRLF is parsed as a single CR.
        .filter(~(F.col("fields")[0].eqNullSafe("\r") & F.col("fields")[1].isNull()))
    )
    file_listing = files.select("file_no", F.col("plain_name").alias("file_name"))
    return CsvFiles(
        file_listing,
        _select_mapped_fields(lookup_join(records, headers, ["file_name"])),
    )


def _position_in_file() -> Column:
    return F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )


def _list_numbered_files(lines: DataFrame, first_file_no: int) -> DataFrame:
    """List and number the input files. Uses Spark's file listing because a scan would skip empty files."""
    names = [path.rpartition("/")[2] for path in lines.inputFiles()]
    if not names:
        raise FileNotFoundError("There are no files to read")
    if len(set(names)) < len(names):
        raise ValueError("The names of the files are not unique")
    listing = pa.table({"file_name": names, "plain_name": list(map(unquote, names))})
    numbered = add_row_numbers(
        lines.sparkSession.createDataFrame(listing), [], ["plain_name"], "file_no"
    )
    return numbered.withColumn("file_no", F.col("file_no") + first_file_no - 1)


def _read_header_lines(lines: DataFrame) -> DataFrame:
    """Read enough leading lines of each file into ``content`` to cover its header, which may be multiline."""
    first_block = lines.filter(F.col("_metadata.file_block_start") == 0)
    indexed_lines = first_block.select(
        "_metadata.file_name", F.monotonically_increasing_id().alias("place"), "value"
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"], "\n"
    )
    max_lines = _HEADER_LINES
    while True:
        by_file = top_rows(indexed_lines, ["file_name"], ["place"], max_lines).groupBy(
            "file_name"
        )
        file_heads = materialize(
            by_file.agg(content.alias("content"), F.count("*").alias("lines"))
        )
        if file_heads.filter(
            (F.col("lines") == max_lines) & F.col("content").rlike(_UNFINISHED_HEADER)
        ).isEmpty():
            return file_heads
        max_lines *= _HEADER_LINES
