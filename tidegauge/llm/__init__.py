"""Operators that turn raw pages and documents into training data for language models.

- Web text extraction and URL filtering: ``html_text``, ``url_filter``.
- Quality and safety filtering: ``quality_rules``, ``quality_classifier``, ``toxicity``, ``secret_scan``.
- Near-duplicate detection: ``text_dedup``, ``embedding_dedup``.
- Corpus mixing and tokenization: ``mixing``, ``bpe``.

``queries`` applies each operator to a directory of tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
