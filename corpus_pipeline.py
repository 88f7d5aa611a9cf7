"""From raw documents to packed training sequences, stage by stage.

Each stage is a function (spark, docs, tables_dir) -> DataFrame. What it
returns is written as Parquet to the session's shared checkpoint folder and
read back as the next stage's documents, so a lost executor costs a stage's
tasks and no more. All stages but the last return the columns they were given.

    spark-submit corpus_pipeline.py /data/tables /data/out/sequences
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from snapledger.llm.langid import keep_identified
from snapledger.llm.mixing import mixed_documents
from snapledger.llm.packing import pack_documents
from snapledger.llm.simhash import drop_near_duplicates
from snapledger.llm.surrogates import pseudonymize
from snapledger.session import build_session, checkpoint_root


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are in no language or clearly not in the one they are labelled with."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give personal data surrogates; set spark.snapledger.surrogateKey to a secret of your own."""
    return pseudonymize(docs, spark.conf.get("spark.snapledger.surrogateKey", "local trial key"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the packed pieces of the last one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
