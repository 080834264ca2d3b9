"""End-to-end pipeline tests, using a corpus with a synthetic test case for each stage."""

from collections import Counter
from unittest import mock

from pyspark.sql import functions as F

import corpus_pipeline
from idweave.cli import main
from idweave.llm import corpus
from idweave.llm.tokenizer import BYTE_BPE
from idweave.sources.outputs import OutputFolder
from idweave.sources.scratch import stage
from tests.llm.support import reference_encode, generate_text, read_rows, write_corpus


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    footer = generate_text(100, 12)
    question = generate_text(101, 25)
    long_text = generate_text(102, 3000)
    texts = {n: f"{generate_text(n, 80)}\n{footer}" for n in range(5)}
    texts |= {
        10: None,
        11: "1234 5678",
        20: long_text,
        21: long_text,
        22: f"{long_text} Ka.",
    }
    texts |= {30: f"{generate_text(30, 40)} {question}", 40: generate_text(40, 80)}
    rows = [
        (doc_id, text, None if doc_id == 40 else "xx") for doc_id, text in texts.items()
    ]
    folder = write_corpus(tmp_path, rows, [(1, question)])

    docs_df = corpus.read_documents(spark, folder)
    schema, dropped_ids = docs_df.schema, {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, stage(transform(spark, docs_df, folder))
        assert docs_df.schema == schema
        dropped_ids[name] = {
            row.doc_id for row in previous_df.join(docs_df, "doc_id", "anti").collect()
        }
    assert dropped_ids == {
        "language_id": {10, 11},
        "line_dedup": set(),
        "simhash_near_dedup": {21, 22},
        "benchmark_decontamination": {30},
    }
    expected_texts = {n: generate_text(n, 80) for n in range(4)} | {
        n: texts[n] for n in (4, 20, 40)
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }

    token_counts = Counter()
    for row in corpus_pipeline.run(spark, folder).collect():
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == {
        n: len(reference_encode(BYTE_BPE, text)) + 1
        for n, text in expected_texts.items()
    }


def test_pipeline_runs_on_each_corpus(spark, corpus_folder):
    input_doc_ids = {doc_id for doc_id, _ in read_rows(corpus_folder)}
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_folder).collect()
    }
    assert packed_doc_ids <= input_doc_ids
    assert len(packed_doc_ids) >= len(input_doc_ids) / 3


def test_failed_pipeline_resumes_after_last_published_stage(spark, tmp_path):
    folder = write_corpus(
        tmp_path / "corpus", [(n, generate_text(n, 5)) for n in range(4)]
    )
    output_path = str(tmp_path / "output")
    started_stages = []
    failing_stages = {1}

    def make_drop_stage(doc_id):
        def transform(spark, docs_df, sf_dir):
            started_stages.append(doc_id)
            text_col = (
                F.raise_error("stopped").cast("string")
                if doc_id in failing_stages
                else F.col("text")
            )
            return docs_df.filter(F.col("doc_id") != doc_id).withColumn(
                "text", text_col
            )

        return f"without_{doc_id}", transform

    def run_pipeline(*flags):
        started_stages.clear()
        argv = ["run", "--input", folder, "--output", output_path, *flags]
        return main(argv, {"run": corpus_pipeline.run}), started_stages

    with mock.patch.object(
        corpus_pipeline, "STAGES", list(map(make_drop_stage, range(3)))
    ):
        assert run_pipeline("--resume") == (1, [0, 1])
        failing_stages.clear()
        assert run_pipeline("--resume") == (0, [1, 2])
        result_df = OutputFolder(spark, output_path).current().read("without_2")
        assert [row.doc_id for row in result_df.collect()] == [3]
        assert run_pipeline("--resume") == (0, [])
        assert run_pipeline() == (0, [0, 1, 2])
