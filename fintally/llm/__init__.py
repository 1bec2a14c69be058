"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames:

* ``url_filter``: allow and block lists for web addresses;
* ``source_mixing``: repeat or thin sources until they meet target weights;
* ``exact_dedup`` and ``simhash_dedup``: copies and near copies;
* ``substring_dedup``: passages that already stand in an earlier document;
* ``warc_archive``: seekable compressed web archives, written and read back;
* ``vector_search``: nearest neighbours by cosine;
* ``subword_tokens``: SentencePiece encoding and decoding;
* ``html_extraction``: the main text of web pages;
* ``language_id``: language identification learned from labelled documents;
* ``token_counts``: numbers of tokens under a byte-level BPE vocabulary;
* ``periodic_runs``: passages that are repeated many times in a row;
* ``target_resampling``: a draw of the documents most like a target set.

``jobs`` applies them to the corpus tables. Nothing outside this package
imports it.
"""
