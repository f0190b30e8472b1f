"""The corpus pipeline: from raw documents to the token files of a training mix."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from meltline.llm.decontamination import drop_contaminated
from meltline.llm.mixing import mix_documents
from meltline.llm.near_duplicates import keep_one_of_each_group
from meltline.llm.quality import drop_poor_documents
from meltline.llm.tables import read_corpus_table
from meltline.llm.token_files import tokenize_to_files
from meltline.session import checkpoint_dir

# Each stage takes the session, the documents its predecessor kept, and the folder of the other tables.
STAGES = [
    ("quality", drop_poor_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_documents),
    ("token_files", tokenize_to_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read again by the next stage."""
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
