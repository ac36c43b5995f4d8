"""Corpus preparation for language-model training: one module per operator.

Deduplication (exact, repeated passages, near copies), text classifiers,
secret and licence scans, benchmark decontamination, tokenisation and WARC
archives.  ``satstack.llm.jobs`` applies each of them to a folder of tables.
"""

from satstack.session import ship_by_value

ship_by_value(__name__)
