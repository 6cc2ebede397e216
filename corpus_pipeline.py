"""A text corpus made ready for training: five stages from raw documents to token ids.

Every stage works on all rows the one before it kept, and takes ``(spark, docs,
folder)``: the session, the documents so far, and the folder that holds the
corpus's other tables (``labels``, ``benchmark``). All but the last return the
columns of ``documents``. ``run`` applies them in order; each result is written
to shared storage and read again, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import leaks, quality_rules, secrets, simhash, word_bpe
from tallyframe.llm.queries import vocabulary
from tallyframe.sources.storage import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_rules.judge_documents(docs, labels, with_row=True).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Rows are numbered and stored first, so that just one stays where ids repeat or are null; a null id comes last.
    """
    path = f"{run_folder(spark, 'numbered')}/documents"
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    docs.withColumn("place", place).write.parquet(path)
    numbered = spark.read.parquet(path)
    copies = simhash.near_duplicates(numbered, id_column="place").where("doc_id != component_id")
    copies = copies.select(F.col("doc_id.number").alias("copy"))
    return numbered.join(copies, F.col("place.number") == F.col("copy"), "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked and their length brought up to date."""
    masked = secrets.mask_secrets(docs, secrets.train(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    return word_bpe.encode_documents(docs, vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus in ``sf_dir`` after all stages."""
    docs, results = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
