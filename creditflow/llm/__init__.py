"""Preparing text corpora for language-model training.

Every operator takes a DataFrame and column names and returns a DataFrame:

* ``langid``        language of a text from rank-order n-gram profiles
* ``token_counts``  word-piece counts from a longest-match automaton
* ``quality``       quality rules as one projection of built-in functions
* ``near_dups``     near-duplicate groups from an LSH forest
* ``repeats``       passages repeated across documents, by prefix-free parsing
* ``repeated_words`` repeated word passages, by difference-cover anchors
* ``pieces``        SentencePiece encoding and decoding by suffix-array matching
* ``html_text``     main text of web pages, by a conditional random field
* ``decontaminate`` benchmark passages in documents, by FM-indexes
* ``pii``           personal data, disguised spellings included
* ``simhash``       near-duplicate groups from 64-bit fingerprints, by multi-index hashing
* ``phrases``       phrases whose words belong together, counted with double-array tries
* ``conversations`` cheapest repairs of the turn structure of conversations

``jobs`` holds the ready-made jobs over a folder of tables.
"""
