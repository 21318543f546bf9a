"""Finding everything that stored records hold about some customers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialcast.functions import customer_number
from dialcast.session import scratch_dir
from dialcast.sources.payloads import parse_payloads

#: Ten digits on their own or after +91, in a text without blanks.
NUMBER_IN_TEXT = r"(?<![0-9])(?:(?<=\+)91)?([0-9]{10})(?![0-9])"


class Sources(NamedTuple):
    """What a calls table is loaded from: raw records, JSON lines and calls loaded earlier."""

    raw_calls: DataFrame
    call_payloads: DataFrame
    loaded_calls: DataFrame


def requested_numbers(phones: DataFrame) -> DataFrame:
    """The distinct customer numbers of ``customer_phone`` texts; texts without one are ignored."""
    return phones.select(customer_number("customer_phone").alias("number")).where("number IS NOT NULL").distinct()


def without_customers(sources: Sources, phones: DataFrame) -> Sources:
    """The sources without the records of customers who asked for erasure.

    A call is erased in all its copies if any copy, valid or not, shows a
    requested number. Records without a call id and lines that can't be read go
    if they show one themselves. All other rows stay as they are.
    """
    raw, payloads, loaded = sources
    spark, scratch = raw.sparkSession, scratch_dir(raw.sparkSession, "erased")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Work that several results need is done once."""
        rows.write.parquet(f"{scratch}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{scratch}/{name}")

    numbers = stored(requested_numbers(phones), "numbers")
    lines = stored(parse_payloads(payloads).select("is_corrupt", "call_id", "customer_phone", *payloads.columns), "lines")

    def showing(records: DataFrame) -> DataFrame:
        calls = records.where("call_id IS NOT NULL").select("call_id", customer_number("customer_phone").alias("number"))
        return calls.join(numbers, "number", "left_semi").select("call_id")

    erased = showing(raw).unionByName(showing(lines)).unionByName(showing(loaded)).distinct()
    id_key = F.concat(F.lit("i"), F.col("call_id"))
    by_number = numbers.select(F.concat(F.lit("n"), F.col("number")).alias("mark"))
    marks = stored(erased.select(id_key.alias("mark")).unionByName(by_number), "marks")

    def staying(records: DataFrame, own: Column) -> DataFrame:
        return records.withColumn("mark", own).join(marks, "mark", "left_anti").drop("mark")

    # A record without an id is looked up by its number; one with neither matches nothing.
    own = F.coalesce(id_key, F.concat(F.lit("n"), customer_number("customer_phone")))
    readable = staying(lines.where("NOT is_corrupt"), own).select(*payloads.columns)
    corrupt = lines.where("is_corrupt").select(*payloads.columns)
    place = ["source_file", "line_no"]
    shown = F.regexp_extract_all(F.translate("payload", " ", ""), F.lit(NUMBER_IN_TEXT))
    naming = corrupt.select(*place, F.explode(shown).alias("number")).join(numbers, "number", "left_semi").select(*place)
    corrupt = corrupt.join(naming, place, "left_anti").select(*payloads.columns)
    return Sources(staying(raw, own), readable.unionByName(corrupt), staying(loaded, own))
