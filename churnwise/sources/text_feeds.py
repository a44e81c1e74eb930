"""Landing feeds that arrive as text, without losing or failing on bad records.

A text feed is a folder of JSON lines, one record a line, all values as text or null.
Each value must read as its column's declared type. Records with one that doesn't are
set aside with their line as it stands in the file; all others land typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources import store
from churnwise.sources.schemas import FEED_SCHEMAS

_BROKEN = "_unreadable"
SET_ASIDE = "feed string, row_key string, bad_columns array<string>, raw_text string"


def write_text_feed(rows: DataFrame, path: str) -> None:
    """Write rows as a text feed to a new folder."""
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in rows.columns])
    rows.select(F.to_json(values, {"ignoreNullFields": "false"}).alias("value")).write.text(path)


def parse_records(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``raw_text``, the typed columns and ``bad_columns``, the names of those whose
    text doesn't read as their type (all, if the line is no record)."""
    texts = T.StructType([*(T.StructField(f.name, T.StringType()) for f in schema), T.StructField(_BROKEN, T.StringType())])
    record = F.from_json("value", texts, {"columnNameOfCorruptRecord": _BROKEN})
    # Exploded, a record is read once; as a plain column Spark would read it again
    # for every column and filter that looks into it.
    parsed = lines.select(F.col("value").alias("raw_text"), F.explode(F.array(record)).alias("r"))

    def typed(field: T.StructField) -> Column:
        return F.col("r")[field.name].try_cast(field.dataType)

    bad = [F.when(F.col("r")[f.name].isNotNull() & typed(f).isNull(), F.lit(f.name)) for f in schema]
    whole = F.col("r").isNull() | F.col("r")[_BROKEN].isNotNull()
    return parsed.select(
        "raw_text", F.col("r")[schema[0].name].alias("row_key"), *[typed(f).alias(f.name) for f in schema],
        F.when(whole, F.array(*[F.lit(n) for n in schema.names])).otherwise(F.array_compact(F.array(*bad))).alias("bad_columns"))


def land_text_feed(spark: SparkSession, path: str, name: str, warehouse: str, load_id: str) -> DataFrame:
    """Land one text feed as a typed staging table and return the records set aside,
    in a table of their own. A rerun replaces both."""
    schema = FEED_SCHEMAS[name]
    records = parse_records(spark.read.text(path, lineSep="\n"), schema)
    store.replace_snapshot(records.where("size(bad_columns) = 0").select(*schema.names), f"{warehouse}/staging/{name}", load_id)
    aside = records.where("size(bad_columns) > 0").select(F.lit(name).alias("feed"), "row_key", "bad_columns", "raw_text")
    return store.replace_snapshot(aside, f"{warehouse}/set_aside/{name}", load_id)
