"""Corpus preparation for language model training: filtering, scanning, deduplication, mixing and token files.

``quality_classifier``  scores documents using attention over their passages
``quality_rules``       rejects documents whose statistics are outliers for their language and source
``url_filter``          allows or blocks URLs using rules and boosted trees
``licenses``            detects known licence texts and notices
``personal_data``       detects and redacts PII such as e-mail addresses and card numbers
``secret_scan``         detects passwords, keys and high-entropy strings
``near_duplicates``     clusters near-duplicate documents by word shingle similarity
``decontamination``     detects benchmark items in documents
``edit_leaks``          computes the word-level edit distance between benchmark items and their copies
``mixing``              upsamples and downsamples documents to match target source weights
``token_files``         writes and reads token ids as Parquet
``collocations``        ranks phrases by the strength of association between their words
``jaccard_join``        clusters documents with an exact similarity join that has no false negatives
``vector_codes``        quantizes embeddings to a few bytes each
``queries``             applies each of these operators to a folder of tables

Operators read only the columns they reference. Those that return documents pass all other columns through,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
