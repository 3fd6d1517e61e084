"""Corpus preprocessing for language-model training. The rest of the library does not depend on it.

Operators:

* ``html_text``: main content extraction from web pages, based on text density over line blocks.
* ``url_filter``: host and path rules, and a blocklist prefiltered by a blocked Bloom filter.
* ``language_id``: language identification from known words, backing off to character n-grams.
* ``quality``: quality filters whose thresholds bound the false rejection rate.
* ``language_model``: scoring with an n-gram model that uses deleted interpolation.
* ``near_duplicates``: near-duplicate clustering, using a Hamming join of MinHash signatures.
* ``substrings``: substring deduplication, using level-wise doubling.
* ``decontamination``: removal of benchmark passages, using a suffix automaton.
* ``packing``: token sequences of power-of-two lengths that never cross document boundaries.
* ``sharding``: minimum-capacity shards that keep groups together.

``queries`` applies each operator to a directory of tables, and ``sql`` provides SQL equivalents of
most queries for the tests. The remaining modules are utilities shared by the operators.
"""
