"""Prepare text corpora for language-model training: filter, deduplicate, annotate and pack.

Operators take DataFrames with an integer `doc_id` column and a `text` column. Nothing else in the
library depends on this package.
"""

from skyledger.session import register_module_by_value

register_module_by_value(__name__)
