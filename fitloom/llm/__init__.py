"""Operators that turn a raw text corpus into training data for language models.

``quality_rules``       text statistics and a likelihood ratio against trusted documents
``quality_classifier``  a factorisation machine trained on labelled documents
``language_id``         per-document language mixture estimation
``line_dedup``          deduplication of repeated runs of lines
``substring_dedup``     deduplication of repeated passages
``jaccard_join``        near-duplicate clustering
``decontamination``     benchmark contamination detection
``token_counts``        exact token counts for texts of any length
``packing``             document packing into fixed-length sequences
``warc``                web archive (WARC) reader and writer

``queries`` applies each operator to the tables in a data directory. The other modules are shared utilities.

A documents table has an integer ``doc_id`` and a string ``text``. Operators that return the
documents pass all other columns through, but output columns overwrite input columns of the same name.
Nothing else in the library depends on this package.
"""
