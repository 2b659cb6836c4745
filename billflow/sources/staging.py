"""Staged invoice files: scan, incremental load, full refresh, quarantine and audit.

Invoice files land as headed CSV files under a stage folder. Every field arrives as
text; conversion to the target's types is strict (see ``billflow.functions.parsing``).

Incremental loading uses the Structured Streaming file source with an
``availableNow`` trigger: the stream's checkpoint records which file names were
taken, so a rerun or a restart after a failure reads only files it has not seen.
Each micro-batch is written into its own ``batch_id`` partition with dynamic
partition overwrite, so a batch replayed after a failure replaces its own output
instead of adding it twice. Lines that fail conversion go to a quarantine table
with the name of the first failing field.

A target lives in generations: a full refresh starts a new generation (new data
folder and new checkpoint together) and records it in a small generations table;
readers and incremental runs use the latest generation. Earlier generations are
left in place for the operator to remove.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from billflow.functions.parsing import parse_bigint_text, parse_date_text, parse_decimal_text
from billflow.session import new_run_dir

# Columns of a staged invoice file, in file order, all read as text.
STAGED_COLUMNS = (
    "invoice_id",
    "transaction_id",
    "organization_id",
    "status",
    "amount",
    "payment_amount",
    "currency",
    "invoice_date",
    "memo",
)

# Fields converted on load, in the order that decides a rejected line's reason.
CONVERTED_FIELDS = (
    ("invoice_id", parse_bigint_text),
    ("transaction_id", parse_bigint_text),
    ("organization_id", parse_bigint_text),
    ("amount", parse_decimal_text),
    ("payment_amount", parse_decimal_text),
    ("invoice_date", parse_date_text),
)

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("organization_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("payment_amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("memo", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)
# Lines as written: the target holds those not rejected, the quarantine the others.
LINES_SCHEMA = T.StructType(
    [
        *TARGET_SCHEMA.fields,
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("rejected", T.BooleanType()),
    ]
)
GENERATIONS_SCHEMA = T.StructType(
    [T.StructField("generation", T.StringType()), T.StructField("created_at", T.TimestampType())]
)

# Size of the files taken at once unless a load gives a number of files, so that a first load isn't one batch of the whole
# stage. Each batch has a fixed cost, so thousands of small files are taken together.
BYTES_PER_BATCH = 2 * 1024**3

# Staged files are many and small. Unless told so, Spark deals a task only a few of them.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(64 * 1024)}
# It also lists each folder, and checks each new file, in a task of its own; a load lists the stage several times.
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 2
# Loaded and rejected lines go to folders of their own. With a file open for each, a task needn't sort its lines first.
WRITING_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# Reader options for staged CSV files, plain or compressed: quoted fields may hold commas,
# doubled quotes and line breaks; spaces are data. A file that can't be read to its end fails the
# load, which then takes the file again. The header is read as a line, to match columns by name.
CSV_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{csv,csv.gz,csv.bz2}",
}
# Fields by place; a line with more or fewer of them is kept in ``_malformed``.
FIELDS = tuple(f"_field{i}" for i in range(len(STAGED_COLUMNS)))
STAGED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (*FIELDS, "_malformed")])

_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _folder_path(location: str) -> str:
    folder = re.sub(_SCHEME, "", location).rstrip("/")
    if not re.match(_SCHEME, location) and not folder.startswith("/"):
        folder = os.path.abspath(folder)
    return folder


def relative_file_name(location: str) -> Column:
    """The file's path below the stage folder as given, e.g. ``landing/.../batch 1.csv``."""
    folder = _folder_path(location)
    path = F.regexp_replace("_metadata.file_path", _SCHEME, "")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(decoded, F.lit(len(folder) + 2), F.length(decoded))


def with_file_path(df: DataFrame) -> DataFrame:
    """A scan of staged files with the encoded path of each line's file, from which :func:`number_lines` takes its name."""
    return df.withColumn("file_path", F.col("_metadata.file_path"))


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Reads and loads that run inside deal each task many small files."""
    settings = SMALL_FILES_CONF | WRITING_CONF | {LISTING_CONF: str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def number_lines(df: DataFrame, location: str) -> DataFrame:
    """Staged columns as text with ``file_name`` and ``line_no``, the line's position in its file, the header being line 1.

    ``df`` is a scan of the staged files under ``location`` as it was read, :func:`with_file_path`. The name, as in
    :func:`relative_file_name`, is worked out once for each file. A multi-line CSV file is never split, so its lines follow each
    other inside one scan partition and are counted as they pass, however large the file is. Each column is taken from the place
    the file's own header gives it. ``malformed`` marks lines whose number of fields is wrong, and all
    lines of a file whose header lacks a column.
    """

    below = len(_folder_path(location)) + 1

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, name, line, places = None, None, 0, []
        for batch in batches:
            paths, *fields, malformed = batch.columns
            files = pc.run_end_encode(paths)
            start, found = 0, []
            for path, end in zip(files.values.to_pylist(), files.run_ends.to_pylist()):
                if path != current:
                    header = [(field[start].as_py() or "").strip(" ").lower() for field in fields]
                    places = [header.index(column) if column in header else None for column in STAGED_COLUMNS]
                    current, line, start = path, 1, start + 1
                    name = pa.scalar(unquote(re.sub(_SCHEME, "", path))[below:])
                n = end - start
                texts = [pa.nulls(n, pa.string()) if place is None else fields[place].slice(start, n) for place in places]
                wrong = pa.array(np.ones(n, bool)) if None in places else malformed.slice(start, n)
                numbers = pa.array(np.arange(line + 1, line + n + 1))
                found.append(pa.record_batch([pa.repeat(name, n), numbers, *texts, wrong], ["file_name", "line_no", *STAGED_COLUMNS, "malformed"]))
                line, start = line + n, end
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    texts = ", ".join(f"{name} string" for name in STAGED_COLUMNS)
    return df.select("file_path", *FIELDS, F.col("_malformed").isNotNull().alias("malformed")).mapInArrow(
        number, f"file_name string, line_no bigint, {texts}, malformed boolean"
    )


def read_stage_text(spark: SparkSession, location: str) -> DataFrame:
    """Every data line of every staged file as text, with ``file_name`` and ``line_no``.

    The lines are written to the shared folder first, so that every file is parsed once, however often they are read.
    """
    parsed = new_run_dir(spark, "parsed-lines")
    with many_small_files(spark):
        raw = spark.read.schema(STAGED_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(location)
        lines = number_lines(with_file_path(raw), location)
        lines.write.parquet(parsed)
    return spark.read.schema(lines.schema).parquet(parsed)


def _blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def convert_lines(text: DataFrame) -> DataFrame:
    """Typed target columns plus ``reason``: ``columns`` for a malformed line, else the first field whose text fails."""
    parsers = dict(CONVERTED_FIELDS)
    values = {name: _blank_to_null(F.col(name)) for name in STAGED_COLUMNS}
    # Each field is converted once, in a step of its own; the reason only looks at the outcome.
    converted = text.select(
        "file_name",
        "line_no",
        *[parsers[name](value).alias(name) if name in parsers else value.alias(name) for name, value in values.items()],
        *[values[name].isNotNull().alias(f"_given_{name}") for name in parsers],
        "malformed",
    )
    failures = [F.when(F.col(f"_given_{name}") & F.col(name).isNull(), F.lit(name)) for name in parsers]
    reason = F.coalesce(F.when(F.col("malformed"), F.lit("columns")), *failures)
    return converted.select(*TARGET_SCHEMA.fieldNames(), reason.alias("reason"))


def stage_scan(spark: SparkSession, location: str) -> DataFrame:
    """All lines of all staged files converted to the target's columns.

    Text that does not convert becomes NULL; no line is dropped.
    """
    return convert_lines(read_stage_text(spark, location)).drop("reason")


# --- generations of a load target -------------------------------------------------


def _generations_path(target: str) -> str:
    return f"{target.rstrip('/')}/_generations"


def current_generation(spark: SparkSession, target: str) -> str | None:
    """Latest generation of a target, or None when it was never created."""
    try:
        gens = spark.read.schema(GENERATIONS_SCHEMA).parquet(_generations_path(target))
    except AnalysisException:
        return None
    row = gens.agg(F.max("generation").alias("g")).first()
    return row["g"] if row else None


def new_generation(spark: SparkSession, target: str) -> str:
    """Start an empty generation (lines and checkpoint) and make it current."""
    now = dt.datetime.now(dt.timezone.utc)
    generation = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    base = f"{target.rstrip('/')}/{generation}"
    spark.createDataFrame([], LINES_SCHEMA).coalesce(1).write.partitionBy("batch_id", "rejected").parquet(f"{base}/lines")
    record = spark.createDataFrame([(generation, now)], GENERATIONS_SCHEMA).coalesce(1)
    record.write.mode("append").parquet(_generations_path(target))
    return generation


def _generation_dir(spark: SparkSession, target: str, create: bool = True) -> str | None:
    generation = current_generation(spark, target)
    if generation is None:
        if not create:
            return None
        generation = new_generation(spark, target)
    return f"{target.rstrip('/')}/{generation}"


def _write_batch(batch: DataFrame, batch_id: int, location: str, base: str) -> None:
    """Convert the lines of one micro-batch and write them, loadable or not, into its own partitions."""
    (
        convert_lines(number_lines(batch, location))
        .withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "rejected": F.col("reason").isNotNull()})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", "rejected")
        .parquet(f"{base}/lines")
    )


def take_new_files(
    spark: SparkSession,
    location: str,
    checkpoint: str,
    schema: T.StructType,
    select: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, int], None],
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = "36500d",
) -> None:
    """Hand the rows of files that ``checkpoint`` doesn't know yet to ``write``, as ``select`` picks them.

    Runs until every file now staged is taken. ``write`` gets each batch with its number, and the same number
    again when a batch is repeated after a failure. A file that can't be read to its end fails its batch.
    """
    stream = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("recursiveFileLookup", "true")
        .options(**(options or {}))
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        stream = stream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    with many_small_files(spark):
        query = (
            select(stream.load(location))
            .writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def load_new_table_files(
    spark: SparkSession,
    location: str,
    target: str,
    schema: T.StructType,
    select: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the files of any table not loaded before to ``target``; return the target's rows.

    ``schema`` names the columns of the files (Parquet columns are matched by name) and ``select`` picks what the
    target holds. Every batch has a folder of its own, which a repeated batch writes anew. Without any file so far
    the target is empty.
    """
    base = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/data/batch_id={batch_id}")

    take_new_files(
        spark, location, f"{base}/checkpoint", schema, select, write, file_format, options, max_files_per_trigger
    )
    columns = select(spark.createDataFrame([], schema)).schema
    try:
        return spark.read.schema(columns).parquet(f"{base}/data").select(*columns.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], columns)


def load_new_files(
    spark: SparkSession,
    location: str,
    target: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = "36500d",
) -> str:
    """Append the lines of staged invoice files not loaded before to the target; return its generation folder.

    Loadable lines go to the target, the others to its quarantine. A file name is taken once: a
    file rewritten under a loaded name is not read again, a new name (such as a
    resend) is.
    """
    base = _generation_dir(spark, target)
    take_new_files(
        spark,
        location,
        f"{base}/checkpoint",
        STAGED_TEXT_SCHEMA,
        with_file_path,
        lambda batch, batch_id: _write_batch(batch, batch_id, location, base),
        "csv",
        CSV_OPTIONS,
        max_files_per_trigger,
        max_file_age,
    )
    return base


def full_refresh(spark: SparkSession, location: str, target: str, max_files_per_trigger: int | None = None) -> str:
    """Replace the target and its record of loaded files, then load every staged file once."""
    new_generation(spark, target)
    return load_new_files(spark, location, target, max_files_per_trigger)


def _written_lines(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(f"{base}/lines")


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the target's current generation; empty with the target's columns if none."""
    base = _generation_dir(spark, target, create=False)
    if base is None:
        return spark.createDataFrame([], TARGET_SCHEMA)
    return _written_lines(spark, base).where("not rejected").select(*TARGET_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Rejected lines of the target's current generation with the reason."""
    base = _generation_dir(spark, target, create=False)
    if base is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return _written_lines(spark, base).where("rejected").select(*QUARANTINE_SCHEMA.fieldNames())


def list_staged_files(spark: SparkSession, location: str) -> DataFrame:
    """Names of the files now staged, without reading their contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", CSV_OPTIONS["pathGlobFilter"])
        .load(location)
        .select("_metadata.file_path")
    )
    names = listing.select(relative_file_name(location).alias("file_name"))
    return names.coalesce(4 * spark.sparkContext.defaultParallelism)


def file_audit(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Per staged file: lines, lines loaded, lines rejected, and whether it loaded nothing.

    Counts come from what was written to the target and its quarantine. Staged
    files that gave no line at all appear with zero lines.
    """
    known = list_staged_files(spark, location).withColumn("rejected", F.lit(None).cast("boolean"))
    base = _generation_dir(spark, target, create=False)
    if base is not None:
        known = known.unionByName(_written_lines(spark, base).select("file_name", "rejected"))
    return known.groupBy("file_name").agg(
        F.count("rejected").alias("lines"),
        F.count_if(~F.col("rejected")).alias("loaded"),
        F.count_if("rejected").alias("rejected"),
        (F.count_if(~F.col("rejected")) == 0).alias("empty_load"),
    )


def infer_stage_schema(spark: SparkSession, location: str, file_format: str = "parquet") -> DataFrame:
    """Rows of staged files under a schema inferred from the files themselves.

    Parquet files with different columns are merged by name (a column missing from
    a file is NULL on its rows); CSV columns get types inferred from their text.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if file_format == "parquet":
        return reader.option("mergeSchema", "true").parquet(location)
    if file_format == "csv":
        return reader.options(**CSV_OPTIONS).options(header="true", inferSchema="true").csv(location)
    return reader.format(file_format).load(location)
