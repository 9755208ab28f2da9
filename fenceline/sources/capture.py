"""Readers for packet captures exported as CSV."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from fenceline.functions.times import utc_now
from fenceline.schemas import TEXT, schema
from fenceline.sources.files import Folder

# CSV headers required for publishing, mapped to their output column names.
HEADERS = {
    "frame_time": "frame_time",
    "src_host": "src_host",
    "mqtt.topic": "mqtt_topic",
    "mqtt.msg": "mqtt_msg",
}

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and quoted fields may span lines.
CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_HEADER_BYTES = 1 << 16
_FIRST_LINE = re.compile(r"\ufeff?[\r\n]*([^\r\n]*)(\r\n?|\n)?")


def list_capture(spark: SparkSession, path: str) -> DataFrame:
    """List the `path`, `length` and `modificationTime` of the files at `path` without reading their contents."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "length", "modificationTime")


def read_capture(
    spark: SparkSession, path: str, machines: Sequence[str] = ()
) -> DataFrame:
    """Read frames from the CSV files at `path`, each with a header row. See `read_capture_files`."""
    return read_capture_files(
        spark,
        sorted(file.path for file in list_capture(spark, path).collect()),
        machines,
    )


def read_capture_files(
    spark: SparkSession, files: Sequence[str], machines: Sequence[str] = ()
) -> DataFrame:
    """Read frames from CSV files with header rows, keeping every field as a string.

    Exports differ in their extra columns, so the schema is built from each file's header. Missing input or a missing
    required column raises an error. If `machines` is given, only topic and message are required: every frame is
    replicated for each machine and assigned the current time. Fields may span lines, so one task parses a whole file.
    """
    if not files:
        raise FileNotFoundError("The capture has no files.")
    by_header = defaultdict(list)
    for file in files:
        by_header[
            _FIRST_LINE.match(Folder(spark, file).read_text(_HEADER_BYTES)).groups("\n")
        ].append(file)
    required = {
        header: name
        for header, name in HEADERS.items()
        if not machines or header.startswith("mqtt.")
    }
    frames = reduce(
        DataFrame.union,
        (
            _parse_csv_files(spark, paths, required, *header_key)
            for header_key, paths in by_header.items()
        ),
    )
    if not machines:
        return frames
    frames = frames.withColumn("src_host", explode(lit(list(dict.fromkeys(machines)))))
    return frames.withColumn("frame_time", lit(utc_now().isoformat()))


def _parse_csv_files(
    spark: SparkSession,
    files: Sequence[str],
    required: Mapping[str, str],
    header_line: str,
    line_sep: str,
) -> DataFrame:
    headers = next(csv.reader([header_line]))
    missing = [header for header in required if header not in headers]
    if missing:
        raise ValueError(f"The capture at {files[0]} lacks the columns {missing}.")
    string_schema = schema(**{f"field_{i}": TEXT for i in range(len(headers))})
    # Escape special characters because Spark interprets paths as glob patterns.
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    # Without an explicit `lineSep`, the parser also normalises line breaks inside quoted fields.
    frames = (
        spark.read.schema(string_schema)
        .options(**CSV_DIALECT, lineSep=line_sep)
        .csv(paths)
    )
    return frames.select(
        *(
            frames[headers.index(header)].alias(name)
            for header, name in required.items()
        )
    )
