"""Loading comma-separated exports whose text may hold line breaks.

A line break ends a record only outside quotes, so where a record ends depends
on every quote before it. Large files are still read by many tasks: a first
pass counts the quotes of each block of a file, the sums over earlier blocks
tell each block whether it begins inside quotes, and a second pass puts the
records together. Records that cross blocks come as pieces and are joined last.
In blocks without any line break inside quotes, every line is a record already.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketroad.session import ship_package
from marketroad.sources.tables import SCHEMAS

BLOCK = ["file", "block"]
#: What a number looks like in an export.
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"


def _assembled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of one task's blocks: ``part`` is ``whole``, or the place of ``text`` in a record that crosses blocks."""
    block, inside, lines, part = None, False, [], "whole"

    def piece(kind: str) -> tuple:
        return (*block, kind, "\n".join(lines))

    for batch in batches:
        found = []
        for text, file, start, opened in zip(batch["value"], batch["file"], batch["block"], batch["opened"]):
            if (file, start) != block:
                if lines:
                    found.append(piece("middle" if part == "end" else "start"))
                block, inside, lines = (file, start), bool(opened), []
                part = "end" if inside else "whole"
            lines.append(text)
            inside ^= text.count('"') % 2 == 1
            if not inside:
                found.append(piece(part))
                lines, part = [], "whole"
        yield pd.DataFrame(found, columns=[*BLOCK, "part", "text"])
    if lines:
        yield pd.DataFrame([piece("middle" if part == "end" else "start")], columns=[*BLOCK, "part", "text"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``text`` of every record of the files at ``path``, without their header lines and line ends.

    Quotes inside quoted text are doubled. A quote that is never closed makes
    one record of all that follows it.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block that a task reads.
    blocks = lines.groupBy(*BLOCK).agg(F.sum(quotes).alias("quotes"), F.count_if(quotes % 2 == 1).alias("uneven")).select(
        *BLOCK, "uneven", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("opened")
    )
    plain = ~F.col("opened") & (F.col("uneven") == 0)
    single = lines.join(F.broadcast(blocks.where(plain)), BLOCK).select(*BLOCK, F.col("value").alias("text"))
    schema = "file string, block long, part string, text string"
    records = lines.join(F.broadcast(blocks.where(~plain)), BLOCK).select("value", *BLOCK, "opened").mapInPandas(_assembled, schema)
    # At most two pieces for each block.
    order = Window.partitionBy("file").orderBy("block", F.col("part") == "start")
    crossing = records.where("part != 'whole'").withColumn("nth", F.count_if(F.col("part") == "start").over(order))
    pieces = F.sort_array(F.collect_list(F.struct("block", "text")))
    joined = crossing.groupBy("file", "nth").agg(F.min("block").alias("block"), F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"))
    whole = records.where("part = 'whole'").select(*BLOCK, "text").unionByName(joined.select(*BLOCK, "text")).unionByName(single)
    return whole.select(F.regexp_replace("text", r"\r\z", "").alias("text"), *BLOCK)


def _typed(text: Column, kind: T.DataType) -> tuple[Column, Column]:
    """``text`` as a value of ``kind``, and whether it fits."""
    if isinstance(kind, T.StringType):
        return text, F.lit(True)
    value = text.try_cast(kind)
    shape = NUMBER if isinstance(kind, (T.DoubleType, T.FloatType)) else WHOLE_NUMBER
    fits = text.isNull() | (text.rlike(shape) & value.isNotNull())
    return value, fits


def parse_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The records of table ``name`` with their declared types, and ``malformed``: the text of records that don't fit.

    A record is malformed if its number of fields isn't the table's or if a
    value isn't one of its column's type; all its columns are then NULL. Empty
    fields and empty text are NULL. Other text stays as it is, blanks included.
    The first column is the export's index, whatever its header says.
    """
    fields = SCHEMAS[name].fields
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in fields]).add("_rest", T.StringType())
    options = {"escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "_rest", "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"}
    parsed = read_records(spark, path).withColumn("row", F.from_csv("text", F.lit(texts.simpleString()), options))
    header = ",".join(f.name for f in fields[1:])
    parsed = parsed.where(~((F.col("block") == 0) & F.replace("text", F.lit('"'), F.lit("")).endswith("," + header)))
    typed = {f.name: _typed(F.nullif(F.col(f"row.{f.name}"), F.lit("")), f.dataType) for f in fields}
    fits = F.col("row._rest").isNull() & (F.col("text") != "")
    for _, own in typed.values():
        fits = fits & own
    return parsed.withColumn("fits", fits).select(
        *(F.when(F.col("fits"), value).alias(column) for column, (value, _) in typed.items()),
        F.when(~F.col("fits"), F.col("text")).alias("malformed"),
    )


def read_traffic_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The well-formed records of a traffic export, in the declared schema of table ``name``."""
    return parse_export(spark, path, name).where("malformed IS NULL").drop("malformed")
