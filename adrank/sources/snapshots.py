"""Crawl snapshot lines: scan, clean, stack old and new formats, rank scrape order, land.

A snapshot is one file per task and crawl day; its lines keep the file order
``(scraped_file, row_idx)``, which is the order every "last line" rule uses. The raw table
may hold copies of a line (a batch landed twice) and repeated header lines (a second
same-day run appended to the file); both are removed here.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.functions.text import crawl_date
from adrank.operators.ranks import rank_within
from adrank.session import reliable_checkpoint
from adrank.shipping import ship_by_value

ship_by_value(__name__)

LINE_KEY = ["scraped_file", "row_idx"]
TEXT_COLUMNS = ["title", "url", "salary", "date", "company", "description", "raw_description", "search_url"]
LINE_COLUMNS = ["task", "scraped_file", "row_idx", *TEXT_COLUMNS, "depth"]

# Schema of an exported snapshot CSV file in the current format.
CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS] + [T.StructField("depth", T.IntegerType())]
)


def is_header(df: DataFrame) -> F.Column:
    """A repeated header line holds the column names as values."""
    return F.coalesce((F.col("url") == "url") & (F.col("title") == "title"), F.lit(False))


def conform(df: DataFrame) -> DataFrame:
    """Project a snapshot frame of any format onto the line columns (missing ones null)."""
    cols = []
    for c in LINE_COLUMNS:
        if c in df.columns:
            cols.append(F.col(c))
        elif c == "depth":
            cols.append(F.lit(None).cast("int").alias(c))
        elif c == "row_idx":
            cols.append(F.lit(None).cast("bigint").alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return df.select(*cols)


def union_formats(frames: list[DataFrame]) -> DataFrame:
    """Stack snapshot frames by column name; columns a format lacks become null."""
    out = None
    for f in frames:
        f = f.drop(*[c for c in f.columns if c.startswith("download_")])
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return conform(out)


def clean_lines(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Lines without header rows and transport columns; one row per line when ``dedup``.

    Copies of a line share ``(scraped_file, row_idx)`` and are full copies, so any one may stay.
    Callers that aggregate per ad anyway pass ``dedup=False`` and save the shuffle.
    """
    df = conform(raw).where(~is_header(raw))
    if dedup:
        df = df.dropDuplicates(LINE_KEY)
    return df


def with_crawl_date(df: DataFrame) -> DataFrame:
    return df.withColumn("crawl_date", crawl_date("scraped_file"))


def scrape_order_rank(lines: DataFrame, flagged: bool = False) -> DataFrame:
    """Add ``scrape_order_rank`` per file, in (0, 1], 1 for the first ad shown.

    Files with a depth: dense rank of depth descending over the file's distinct depths.
    Else files with search URLs: position from the end within (file, search_url) over the
    group size. Else the same over the whole file. ``lines`` must hold one row per line.
    ``flagged``: the lines carry ``_has_depth`` and ``_has_search``, as their file's header says;
    otherwise a file has what any of its lines has.
    """
    flags = None if flagged else lines.groupBy("scraped_file").agg(
        F.max(F.col("depth").isNotNull()).alias("_has_depth"),
        F.max(F.col("search_url").isNotNull()).alias("_has_search"),
    )
    df = lines if flagged else lines.join(flags, "scraped_file")

    # Depth files: distinct (file, depth) values only, a tiny table.
    depths = df.where("_has_depth AND depth IS NOT NULL").select("scraped_file", "depth").distinct()
    depth_rank = rank_within(depths, ["scraped_file"], "depth", weight=None).select(
        "scraped_file", "depth",
        ((F.col("_total") - F.col("_below")) / F.col("_total")).alias("_depth_rank"),
    )

    # Position fallbacks: rows of files without depth; the row index is unique per file.
    pos_in = df.where("NOT _has_depth").withColumn(
        "_grp", F.when(F.col("_has_search"), F.col("search_url")).otherwise(F.lit(""))
    ).where(F.col("_grp").isNotNull())
    pos = rank_within(pos_in.select("scraped_file", "_grp", "row_idx"), ["scraped_file", "_grp"], "row_idx", weight=None)
    pos = pos.select(
        "scraped_file", "row_idx",
        ((F.col("_total") - F.col("_below")) / F.col("_total")).alias("_pos_rank"),
    )

    out = (
        df.join(depth_rank, ["scraped_file", "depth"], "left")
        .join(pos, ["scraped_file", "row_idx"], "left")
        .withColumn(
            "scrape_order_rank",
            F.when(F.col("_has_depth"), F.col("_depth_rank")).otherwise(F.col("_pos_rank")),
        )
    )
    return out.drop("_has_depth", "_has_search", "_depth_rank", "_pos_rank")


def read_snapshot_csv(spark: SparkSession, paths: list[str], task: str) -> DataFrame:
    """Read exported snapshot CSV files of one task into line columns.

    Files are grouped by their header, since Spark maps a user schema onto CSV columns by
    position; each group is read with the schema of its own header, then stacked by name.
    Multi-line quoted descriptions survive. ``row_idx`` is the line position in its file.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        first = spark.read.text(p).limit(1).collect()
        if not first:
            continue  # an empty file has no lines
        header = tuple(h.strip() for h in first[0][0].split(","))
        by_header.setdefault(header, []).append(p)
    frames = []
    for header, group in by_header.items():
        schema = T.StructType(
            [T.StructField(h, T.IntegerType() if h == "depth" else T.StringType()) for h in header]
        )
        df = (
            spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .csv(group)
            .withColumn("scraped_file", F.col("_metadata.file_path"))
        )
        # Whole files are one partition each in multi-line mode, so this id is in file order.
        df = df.withColumn("_mid", F.monotonically_increasing_id())
        df = rank_within(df, ["scraped_file"], "_mid", weight=None, keep_columns=True)
        df = df.withColumn("row_idx", F.col("_below").cast("bigint")).drop("_mid", "_below", "_total")
        frames.append(df.withColumn("task", F.lit(task)))
    if not frames:
        raise FileNotFoundError(f"no snapshot lines for task {task}")
    return union_formats(frames)


def csv_records(content: str) -> tuple[list[str], list[list[str]]]:
    """Header and records of one CSV file; blank lines and repeats of the header are left out."""
    csv.field_size_limit(sys.maxsize)
    rows = [r for r in csv.reader(io.StringIO(content or "", newline="")) if r]
    return (rows[0], [r for r in rows[1:] if r != rows[0]]) if rows else ([], [])


def _file_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*TEXT_COLUMNS, "depth"]
    for batch in batches:
        for file_id, content in zip(*(batch.column(i).to_pylist() for i in range(2))):
            header, records = csv_records(content)
            out = {"file_id": [file_id] * len(records), "row_idx": range(len(records))}
            for name in names:
                at = header.index(name) if name in header else None
                out[name] = [(r[at] or None) if at is not None and at < len(r) else None for r in records]
            out |= {"_has_depth": ["depth" in header] * len(records), "_has_search": ["search_url" in header] * len(records)}
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("file_id", pa.int64()), ("row_idx", pa.int64()), *[(n, pa.string()) for n in names],
                 ("_has_depth", pa.bool_()), ("_has_search", pa.bool_())]))


def lines_of_files(files: DataFrame) -> DataFrame:
    """Ranked snapshot lines of raw CSV files (file_id, task, path, content) of any header format.

    Columns are found by header name; missing and empty fields are null, ``depth`` also unless it
    is a whole number, and ``row_idx`` counts a file's records. Each file is parsed as a whole.
    """
    text = ", ".join(f"{c} string" for c in [*TEXT_COLUMNS, "depth"])
    parsed = files.select("file_id", "content").mapInArrow(
        _file_lines, f"file_id long, row_idx long, {text}, _has_depth boolean, _has_search boolean")
    depth = F.when(F.col("depth").rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(depth AS int)"))
    lines = parsed.withColumn("depth", depth).withColumn("scraped_file", F.col("file_id").cast("string"))
    ranked = scrape_order_rank(reliable_checkpoint(lines), flagged=True)
    return ranked.drop("scraped_file").join(files.select("file_id", "task", "path"), "file_id") \
        .withColumn("crawl_date", crawl_date("path"))


def write_landed(df: DataFrame, path: str, file_order: tuple[str, str] = ("scraped_file", "row_idx")) -> None:
    """Land cleaned lines as a new Parquet table partitioned by task and crawl day.

    Range-partitioning on (task, crawl_date, file order) gives each writer a contiguous slice:
    few folders per writer (few files), and a day holding a large share of the lines is split
    across several writers instead of landing on one.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(parts, "task", "crawl_date", *file_order)
        .write
        .partitionBy("task", "crawl_date")
        .parquet(path)
    )
