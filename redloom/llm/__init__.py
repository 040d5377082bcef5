"""Text corpus preparation for language model training.

Operators take a DataFrame of documents (``doc_id``, ``text``) or web pages (``page_id``, ``url``, ``html``).
Ids are integers. Other columns may have any name, but are overwritten if they collide with an output column.

* ``web_archives``: byte-range reads of WARC records in ZIP archives.
* ``url_filter``: URL filtering with host and path rules and blocklists.
* ``html_extraction``: main text extraction from web pages.
* ``language_id``: language identification.
* ``quality_rules``, ``quality_classifier``: quality filtering with heuristics or a supervised classifier.
* ``simhash``, ``repeats``: detection of near-duplicate documents and duplicate passages.
* ``decontamination``: detection of passages that overlap with test sets.
* ``bpe``: byte-pair encoding of text to token ids, and decoding.
* ``hidden_markov``: text likelihood under a language model trained on the corpus.
* ``prefix_trie``: common prefixes across conversations.
* ``hard_negatives``: triplet mining from labelled vectors for contrastive training.
* ``queries``: predefined queries that run each operator on a folder of standard tables.
"""
