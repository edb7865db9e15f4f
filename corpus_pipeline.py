"""Prepares a text corpus for training: from raw documents to packed token sequences.

``run`` applies STAGES in order to the table ``documents``. Each stage's output is
written to the shared checkpoint folder and read back, so a stage never depends on
executors that worked for an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm import language, line_dedup, mixing, near_duplicates, packing
from airlens.llm.queries import tokenizer_path
from airlens.llm.tables import read_table, saved


#: Documents that a Python worker receives at once. Whole texts are large rows, and this bounds the memory that they take.
BATCH = 2000
ARROW_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: A language must be more likely than all others together.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: those without a letter, and those that the model finds doubtful.

    Null and empty texts go; repeated rows are judged alike. An empty table stays empty.
    As the first stage, it also lowers the session's Arrow batches to ``BATCH`` rows if they are larger.
    """
    if not 0 < int(spark.conf.get(ARROW_BATCH)) <= BATCH:
        spark.conf.set(ARROW_BATCH, BATCH)
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language.identify(rows, language.train(docs))
    return found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select("row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that occurred before; documents of nothing else go.

    ``n_chars``, if there is such a column, follows the text. Null and empty texts stay as they are; of
    rows with equal texts but different ids only the first keeps its passages.
    """
    cut = line_dedup.remove_repeated_lines(docs).filter((F.col("n_removed") == 0) | (F.trim("row.text") != ""))
    row = F.col("row")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.char_length("row.text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return cut.select(row.alias("row")).select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every class of near duplicates, the one with the least id; null texts are no duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their target weights.

    The order of the rows, file by file, is the order of reading. Null sources form one source.
    """
    return mixing.curriculum(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences that keep the order of reading.

    ``docs`` must be read from files, whose order counts. ``reading`` tells the copies of a
    document apart and rises with that order; ``read_at`` is the first reading in the
    sequence: train on sequences sorted by it. A null text is a document of one token.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    reading = F.shiftleft(F.coalesce(file, F.lit(0)), 40) + F.col("_metadata.row_index")
    ordered = docs.select(F.struct("doc_id", reading.alias("reading")).alias("document"), "text")
    ordered = ordered.repartitionByRange("document.reading").sortWithinPartitions("document.reading")
    packed = packing.pack(ordered, tokenizer_path(), key="document").withColumnRenamed("doc_id", "document")
    read_at = F.min("document.reading").over(Window.partitionBy("sequence_id"))
    return packed.select("document.*", *[c for c in packed.columns if c != "document"], read_at.alias("read_at"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_repeated_passages),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_by_curriculum),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages before packing keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
