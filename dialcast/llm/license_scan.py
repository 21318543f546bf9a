"""Find licence notices in texts with ordered signature rules.

All work is done by column expressions. A text is brought to lower-case words
with single spaces once; a short list of root words decides whether the rules
are tried at all, and each rule's own keyword decides whether its expression
is. Overlapping detections are then resolved on the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialcast.llm.license_rules import BASE_PHRASES, parse_rules

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE_CONFIDENCE = 0.9


def padded_words(text: Column) -> Column:
    """The words of a text in lower case (A-Z), with one space around each."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lowered, _BETWEEN_WORDS, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _places(words: Column, phrase: str) -> Column:
    """Count, first and last start (in words) of a phrase; null where absent."""
    pieces = F.split(words, f" (?={phrase} )")
    return F.when(
        F.contains(words, F.lit(f" {phrase} ")),
        F.struct(
            (F.size(pieces) - 1).cast("long").alias("places"),
            _spaces(F.element_at(pieces, 1)).alias("first"),
            (_spaces(words) - 1 - _spaces(F.element_at(pieces, -1))).alias("last"),
        ),
    )


def _detections(words: Column, rules: Column) -> Column:
    """Every match of every rule whose keyword occurs, as intervals of characters."""

    def matches(rule: Column) -> Column:
        expression = F.concat(F.lit("(?<= )(?:"), rule["regex"], F.lit(")(?= )"))
        found = F.regexp_extract_all(words, expression, F.lit(0))
        gaps = F.split(words, expression)

        def interval(match: Column, at: Column) -> Column:
            before = F.aggregate(F.slice(gaps, 1, at + 1), F.lit(0), lambda total, gap: total + F.length(gap))
            earlier = F.aggregate(F.slice(found, 1, at), F.lit(0), lambda total, text: total + F.length(text))
            return F.struct(
                (before + earlier).alias("start"),
                (before + earlier + F.length(match)).alias("end"),
                rule["priority"].alias("priority"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            )

        return F.transform(found, interval)

    return F.flatten(F.transform(F.filter(rules, lambda rule: F.contains(words, F.concat(F.lit(" "), rule["keyword"]))), matches))


def _resolve(found: Column) -> Column:
    """Drop a detection inside a longer one, and of others that overlap the one of lower priority."""

    def beaten(one: Column, other: Column) -> Column:
        overlap = (one["start"] < other["end"]) & (other["start"] < one["end"])
        longer = (other["end"] - other["start"]) > (one["end"] - one["start"])
        inside = (other["start"] <= one["start"]) & (one["end"] <= other["end"])
        around = (one["start"] <= other["start"]) & (other["end"] <= one["end"])
        same = inside & around
        return overlap & F.when(inside & longer, True).when(around & ~same, False).otherwise(
            other["priority"] < one["priority"]
        )

    return F.filter(found, lambda one: ~F.exists(found, lambda other: beaten(one, other)))


def scan_licenses(
    docs: DataFrame,
    rules: list[tuple[str, float, str, str]] | None = None,
    phrases: dict[str, str] = BASE_PHRASES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report the licences that each text names.

    Returns one row per input row, in whole texts: the id, ``n_words``,
    ``n_base`` (places where one of ``phrases`` stands), ``first_word`` and
    ``last_word`` (smallest and largest start of such a place, null without
    one), ``base_labels``, ``labels`` (those and the rules' labels, distinct,
    sorted, joined by commas; empty without any), ``score`` (confidence of the
    surest detection, 0 without any) and ``detections`` (label, confidence and
    matched text of the rules' detections that were not suppressed). A null or
    empty text has no words and no labels. No rows give no rows.
    """
    rules = parse_rules() if rules is None else rules
    table = F.array(
        *(
            F.struct(
                F.lit(label).alias("label"),
                F.lit(confidence).alias("confidence"),
                F.lit(keyword).alias("keyword"),
                F.lit(regex).alias("regex"),
                F.lit(priority).alias("priority"),
            )
            for priority, (label, confidence, keyword, regex) in enumerate(rules)
        )
    )
    words = F.col("words")
    # Any keyword at all, in one pass over the starts of words.
    keywords = "|".join(sorted({keyword for _, _, keyword, _ in rules}))
    places = F.array_compact(F.array(*(_places(words, phrase) for phrase in phrases)))
    named = F.array_compact(F.array(*(F.when(F.contains(words, F.lit(f" {p} ")), F.lit(l)) for p, l in phrases.items())))
    resolved = F.when(words.rlike(f" (?:{keywords})"), _resolve_once(words, table))
    scanned = (
        docs.select(F.col(id_column).alias("doc_id"), padded_words(F.col(text_column)).alias("words"))
        .withColumn("places", places)
        .withColumn("named", F.array_sort(F.array_distinct(named)))
        .withColumn("found", resolved)
    )
    found = F.coalesce(F.col("found"), F.array().cast("array<struct<start:int,end:int,priority:int,label:string,confidence:double>>"))
    labels = F.array_sort(F.array_union(F.col("named"), F.transform(found, lambda d: d["label"])))
    sure = F.greatest(
        F.coalesce(F.array_max(F.transform(found, lambda d: d["confidence"])), F.lit(0.0)),
        F.when(F.size("named") > 0, F.lit(BASE_CONFIDENCE)).otherwise(F.lit(0.0)),
    )
    return scanned.select(
        "doc_id",
        F.when(words == "  ", F.lit(0)).otherwise(_spaces(words) - 1).cast("long").alias("n_words"),
        F.aggregate("places", F.lit(0).cast("long"), lambda total, p: total + p["places"]).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        sure.alias("score"),
        F.transform(
            found,
            lambda d: F.struct(
                d["label"].alias("label"),
                d["confidence"].alias("confidence"),
                F.substring(words, d["start"] + 1, d["end"] - d["start"]).alias("matched"),
            ),
        ).alias("detections"),
    )


def _resolve_once(words: Column, rules: Column) -> Column:
    """Resolve detections that are computed a single time per row."""
    return F.element_at(F.transform(F.array(_detections(words, rules)), _resolve), 1)
