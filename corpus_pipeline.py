"""Five-stage pipeline that cleans a raw corpus and plans its training batches.

Each stage takes the session, the previous stage's output documents, and the input directory. All
stages except the last return documents with their input columns. Every stage accepts nulls,
duplicate rows, extra columns and empty input; see the underlying operator for how each is handled.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.cli import main
from idweave.llm import (
    corpus,
    decontamination,
    language,
    packing,
    repeated_lines,
    simhash,
)
from idweave.llm.tokenizer import BYTE_BPE
from idweave.sources.outputs import OutputFolder
from idweave.sources.scratch import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled rows and keep documents mostly in known languages.

    Unlabelled documents can pass the filter. Null texts and texts with no letters are dropped.
    """
    return language.keep_known_languages(docs, language.train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping each in one document.

    All rows are kept, even if their text becomes empty, and ``n_chars`` is recomputed.
    """
    deduplicated_df = repeated_lines.drop_repeated_lines(docs)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null texts and texts with no words count as duplicates. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(docs, corpus.read_benchmark(spark, sf_dir))


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every row a batch position. A null text counts as one EOS token."""
    return packing.plan_batches(packing.token_lengths(docs, BYTE_BPE))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", plan_batches),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Clean the corpus in the input directory and plan its training batches.

    Each stage's output is published as a separate run, ``<stage>.parquet``, and read back, so
    losing an executor recomputes at most the current stage. Runs are written to ``output_dir``, or
    to shared scratch space by default. Intermediate tables are deleted after each stage.

    With ``resume``, an interrupted application continues after the last published stage. The input
    must not have changed in the meantime.
    """
    output = OutputFolder(spark, output_dir)
    docs = corpus.read_documents(spark, sf_dir)
    remaining_stages = STAGES
    if resume and output.last_run_number():
        last_run = output.current()
        for stage_number, (name, _) in enumerate(STAGES, start=1):
            if last_run.has(name):
                docs = last_run.read(name)
                remaining_stages = STAGES[stage_number:]
    for name, stage_fn in remaining_stages:
        with scratch_scope():
            docs = output.publish(name, stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
