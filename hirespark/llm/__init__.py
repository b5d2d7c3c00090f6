"""Operators for preparing text corpora that train language models.

Each module holds one operator as a function of DataFrames: personal data
(``private_spans``), near-duplicate documents (``near_duplicates``), mixing
sources to target weights (``source_mix``), language-model scoring
(``suffix_tree_model``), toxicity (``toxicity``), repetition rules
(``repetition``), secrets (``secrets``), benchmark decontamination
(``decontamination``), web-host reputation (``host_reputation``), repeated
passages (``repeated_passages``), byte-level BPE (``byte_bpe``), spelling
variants (``spelling_variants``) and collocations (``collocations``).  ``reports`` applies them to a folder of
input tables.
"""
