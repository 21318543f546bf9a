"""Small documents with odd rows, made up for the tests."""

from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
        # Names that operators use themselves.
        T.StructField("score", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("words", T.StringType()),
    ]
)


def documents(spark, texts, ids=None):
    """A documents table of the given texts; ids count from 0."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, text, None, None, None if text is None else len(text), "x", "y", "z") for i, text in zip(ids, texts, strict=True)
    ]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty, blank, repeated, very long and non-ASCII texts.
ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "one",
    "One",
    "naïve café ŒUVRE été K",
    "a" * 70_000,
    " ".join(f"word{i % 997}" for i in range(60_000)),
    "x y z <|endoftext|> tail",
    "\u0000 zero \u001f unit",
]
