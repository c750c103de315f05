"""Prepare language model training data from a raw corpus.

``divergence``       quality rules based on histogram divergence from a per-language baseline
``classifier``       quality scoring with a factorisation machine
``licenses``         licence and notice detection using hashes of their canonical texts
``simhash``          near-duplicate text detection using a generalised pigeonhole search
``embedding_dedup``  near-duplicate embedding detection using product quantisation
``repeats``          repeated passage detection using suffix arrays
``mixing``           document resampling to match target source weights
``token_counts``     token counts per document
``token_files``      on-disk storage of Huffman-coded token IDs
``packing``          packing into training sequences of equal length and similar cost
``jobs``             ready-to-run jobs that apply these to a directory of tables

Nothing else in the library depends on this package.
"""
