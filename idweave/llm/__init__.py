"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents and reads its ``doc_id`` and ``text`` columns.

=================== ====================================================================
``language``        Language identification, with per-document language proportions
``quality``         Line-level quality filtering; rejects documents that lose too much
``repeated_lines``  Line-level deduplication of lines shared by many documents
``simhash``         Near-duplicate grouping, keeping one document per group
``licenses``        License notice detection
``decontamination`` Benchmark contamination detection
``token_counts``    Incremental token counts, without re-encoding whole texts on edits
``token_store``     Parquet storage for token ids, with selective reads
``packing``         Length bucketing to minimize padding, and batching within buckets
``sharding``        Uniform shuffling into equal-sized shards
=================== ====================================================================

``jobs`` applies each of them to a folder of tables; ``python -m idweave.llm`` runs those jobs.
"""
