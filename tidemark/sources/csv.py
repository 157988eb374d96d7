"""Labelled CSV inputs: headerless lines 'label,f1,...,f28', plain, gzipped or inside zip
archives. Lines are split JVM-side; a line with fewer than 29 fields fails the job; extra
trailing fields are ignored. Line numbers follow file order exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators.ranking import global_rank


class ShortRowError(ValueError):
    """A CSV line has fewer fields than the label and the declared features."""


def parse_lines(lines: DataFrame, features=spec.FEATURES, line_col: str = "line") -> DataFrame:
    """Split text lines into ``target`` (the label read as a double, truncated toward zero)
    and the features as doubles. A short line raises inside the job."""
    need = len(features) + 1
    parts = F.split(F.col(line_col), ",")
    checked = F.when(F.size(parts) >= need, parts).otherwise(
        F.raise_error(F.concat(F.lit(f"labelled CSV line has fewer than {need} fields: "), F.col(line_col))))
    with_parts = lines.withColumn("_p", checked)
    label = F.expr("CAST(trim(_p[0]) AS double)")
    return with_parts.select(
        *[c for c in lines.columns if c != line_col],
        F.when(label >= 0, F.floor(label)).otherwise(F.ceil(label)).cast("int").alias("target"),
        *[F.expr(f"CAST(trim(_p[{i + 1}]) AS double)").alias(f) for i, f in enumerate(features)])


def numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """Text lines with ``file`` and 1-based ``row_no`` within each file, in file order.

    Each scan partition reads its file blocks in order, so (file, block start, position in
    the partition) orders the lines; a range-partitioned global rank turns that into line
    numbers without funnelling a file through one task.
    """
    raw = spark.read.text(paths).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"))
    ranked = global_rank(raw.withColumn("_order", F.struct("file", "_block", "_pos")), "_order")
    firsts = ranked.groupBy("file").agg(F.min("_rank").alias("_first"))
    return (ranked.join(F.broadcast(firsts), "file")
            .withColumn("row_no", (F.col("_rank") - F.col("_first") + 1).cast("bigint"))
            .drop("_block", "_pos", "_order", "_rank", "_first"))


def labelled_csv_scan(spark: SparkSession, paths, features=spec.FEATURES, max_rows: int | None = None) -> DataFrame:
    """One row per line, in file order: ``row_no``, ``target`` and the features."""
    lines = numbered_lines(spark, paths)
    if max_rows is not None:
        lines = lines.where(F.col("row_no") <= max_rows)
    return parse_lines(lines, features).drop("file")


def _archive_lines(batches):
    """mapInPandas body: stream the first .csv or .csv.gz member of each zip archive."""
    import gzip
    import io
    import zipfile

    import pandas as pd
    from pyarrow import fs

    chunk = 20000
    for pdf in batches:
        for path in pdf["path"]:
            filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
            with filesystem.open_input_file(inner) as handle, zipfile.ZipFile(handle) as archive:
                member = next((m for m in archive.infolist()
                               if m.filename.endswith(".csv") or m.filename.endswith(".csv.gz")), None)
                if member is None:
                    raise ValueError(f"archive {path} has no .csv or .csv.gz member")
                stream = archive.open(member)
                if member.filename.endswith(".gz"):
                    stream = gzip.GzipFile(fileobj=stream)
                text = io.TextIOWrapper(stream, encoding="utf-8", newline="")
                name = path.rsplit("/", 1)[-1]
                buf, row = [], 0
                for line in text:
                    line = line.rstrip("\r\n")
                    if not line:
                        continue
                    row += 1
                    buf.append(line)
                    if len(buf) >= chunk:
                        yield pd.DataFrame({"archive": name, "row_no": range(row - len(buf) + 1, row + 1),
                                            "line": buf})
                        buf = []
                if buf:
                    yield pd.DataFrame({"archive": name, "row_no": range(row - len(buf) + 1, row + 1), "line": buf})


def archive_csv_scan(spark: SparkSession, paths: list[str], features=spec.FEATURES,
                     parallelism: int | None = None) -> DataFrame:
    """The labelled CSV inside each zip archive (its first .csv or .csv.gz member), with the
    archive's file name and the row number within it. Archives are streamed member by member
    in chunks, one archive per task, so an archive of any size (over 2 GB too) is read in
    bounded memory; an archive without a CSV member fails the job."""
    n = parallelism or max(1, min(len(paths), spark.sparkContext.defaultParallelism))
    listing = spark.createDataFrame([(p,) for p in paths], "path string").repartition(n)
    lines = listing.mapInPandas(_archive_lines, "archive string, row_no bigint, line string")
    return parse_lines(lines, features)
