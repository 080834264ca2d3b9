"""Tests that incremental segment tree token counts match fully re-encoding the edited text."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from idweave.llm import corpus, token_counts
from idweave.llm.segment_tree import SegmentTree
from idweave.llm.tokenizer import BYTE_BPE, WORD_BPE
from idweave.sources.scratch import stage
from tests.llm.support import documents, reference_encode, generate_text, read_rows
from tests.llm.test_tokenizer import TEXT_FRAGMENTS
from tests.support import to_multiset

EDIT_LOG_SCHEMA = "doc_id bigint, start bigint, end bigint, replacement string"


def run_apply_edits(spark, trees_df, edit_log, tokenizer=BYTE_BPE, **options):
    with_edits_df = token_counts.with_edits(
        trees_df, spark.createDataFrame(edit_log, EDIT_LOG_SCHEMA)
    )
    return token_counts.apply_edits(with_edits_df, tokenizer, **options)


def test_counts_match_reference_before_and_after_edit(spark, corpus_folder):
    trees_df = token_counts.build_trees(
        corpus.read_documents(spark, corpus_folder), BYTE_BPE
    )
    edits_col = F.expr(
        "array(named_struct('start', 7, 'end', 12, 'replacement', 'new text '))"
    )
    actual_df = token_counts.apply_edits(
        trees_df.withColumn("edits", edits_col), BYTE_BPE
    )
    expected = Counter()
    for doc_id, text in read_rows(corpus_folder):
        edited_text = (text or "")[:7] + "new text " + (text or "")[12:]
        counts = [
            len(reference_encode(BYTE_BPE, version)) for version in (text, edited_text)
        ]
        expected[(doc_id, edited_text, *counts)] += 1
    assert (
        to_multiset(actual_df.select("doc_id", "text", "n_tokens_before", "n_tokens"))
        == expected
    )


@pytest.mark.parametrize(
    "tokenizer, leaf_segments", [(BYTE_BPE, 1), (BYTE_BPE, 3), (WORD_BPE, 1)]
)
def test_persisted_trees_match_reference_after_repeated_random_edits(
    spark, tokenizer, leaf_segments
):
    rng = random.Random(leaf_segments)

    def make_random_text(max_fragments: int) -> str:
        return "".join(
            rng.choices(
                [*TEXT_FRAGMENTS, " the", " a", "ing"], k=rng.randint(0, max_fragments)
            )
        )

    texts = {doc_id: make_random_text(60) for doc_id in range(300)}
    trees_df = token_counts.build_trees(
        documents(spark, texts.items()), tokenizer, leaf_segments
    )
    for _ in range(4):
        edit_log = []
        for doc_id, text in texts.items():
            starts = sorted(
                {rng.randint(0, len(text)) for _ in range(rng.randint(0, 5))}
            )
            for start, max_end in reversed(list(zip(starts, [*starts[1:], len(text)]))):
                end = rng.choice([start, max_end, rng.randint(start, max_end)])
                edit_log.append(
                    (doc_id, start, end, make_random_text(rng.choice([0, 2, 40])))
                )
                texts[doc_id] = (
                    texts[doc_id][:start] + edit_log[-1][3] + texts[doc_id][end:]
                )
        trees_df = stage(
            run_apply_edits(
                spark, trees_df, edit_log, tokenizer, leaf_segments=leaf_segments
            )
        )
        assert to_multiset(trees_df.select("doc_id", "text", "n_tokens")) == Counter(
            (doc_id, text, len(reference_encode(tokenizer, text)))
            for doc_id, text in texts.items()
        )


def test_only_text_near_edits_is_reencoded(spark):
    trees_df = token_counts.build_trees(
        documents(spark, [(1, generate_text(1, 50_000)), (2, "A")]), BYTE_BPE
    )
    edit_log = [(1, 10, 12, "x"), (1, 200_000, 200_000, " more")]
    edited, unedited = (
        run_apply_edits(spark, trees_df, edit_log).orderBy("doc_id").collect()
    )
    assert 0 < edited.reencoded_chars < 500
    assert edited.n_tokens == len(reference_encode(BYTE_BPE, edited.text))
    assert (unedited.n_edits, unedited.reencoded_chars, unedited.text) == (0, 0, "A")


def test_handles_null_out_of_range_and_overlapping_edits(spark):
    cases = [
        ([(None, 3, "x")], "0123456789"),
        ([(2, None, "x")], "01x23456789"),
        ([(2, 4, None)], "01456789"),
        ([(-5, 1, "x"), (99, 120, "y")], "x123456789y"),
        ([(6, 2, "x")], "012345x6789"),
        ([(4, 8, "y"), (2, 6, "x"), (3, 4, "")], "01xy89"),
        ([(5, 5, "b"), (5, 5, "a"), (5, 5, "a")], "01234ab56789"),
        ([(0, 10, "")], ""),
    ]
    docs_df = documents(spark, [(n, "0123456789") for n in range(len(cases))])
    edit_log = [(n, *edit) for n, (edits, _) in enumerate(cases) for edit in edits] + [
        (None, 0, 1, "")
    ]
    actual_df = run_apply_edits(
        spark, token_counts.build_trees(docs_df, BYTE_BPE), edit_log
    ).orderBy("doc_id")
    assert [row.text for row in actual_df.collect()] == [text for _, text in cases]


def test_segment_tree_updates_in_place_until_capacity_is_exceeded():
    tree = SegmentTree.over([5, 5, 5, 5], [1, 2, 3, 4])
    leaf, start, end = tree.leaf_at(7)
    assert (start, end) == (5, 10)
    assert tree.replace([(leaf, leaf, [4, 4], [10, 10])]) is tree
    assert (tree.n_tokens, tree.leaf_at(13)[1:]) == (28, (13, 18))
    resized_tree = tree.replace([(leaf, leaf, [1] * 20, [1] * 20)])
    assert (resized_tree.n_tokens, resized_tree.width > tree.width) == (38, True)
