"""Operators that turn raw web text into a training corpus for language models.

All operators follow the same conventions. Each row is a document, and ids may be duplicated or null. An operator that
adds columns overwrites input columns with the same names and preserves the rest. Empty input produces an empty result
with the usual schema.
"""

from dunlin.operators.arrays import register_pickle_by_value

register_pickle_by_value(__name__)
