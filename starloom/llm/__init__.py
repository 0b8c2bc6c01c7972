"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame:

* ``packing``         - pack token pieces into fixed windows with sum-of-squares placement.
* ``suffix_dedup``    - remove byte passages that occur more than once in the corpus.
* ``pii``             - replace personal data by keyed, format-preserving pseudonyms.
* ``near_dup``        - group near-duplicate documents with SuperMinHash signatures.
* ``line_templates``  - drop line templates that recur across documents.
* ``token_files``     - write token ids as compressed, checksummed blocks and read them.
* ``decontaminate``   - find and remove benchmark passages in training text.
* ``language_id``     - predict a text's language by cross-parsing it.
* ``main_text``       - extract the article of web pages by per-host consensus.
* ``vector_search``   - nearest neighbours with a hierarchical k-means tree.
* ``weighted_fingerprints`` - estimate how alike texts are by consistent weighted sampling.
* ``word_variants``   - group spelling variants with grams of variable length.
* ``periodic_runs``   - find and cut down stretches that repeat a short unit.

``text_arrays`` and ``word_tokens`` hold what several of them share, and ``queries``
applies each operator to the tables of a folder.
"""
