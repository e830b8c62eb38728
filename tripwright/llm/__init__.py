"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless an operator
documents otherwise, edge cases are handled as follows:

* Null text is treated as an empty string, and text is never truncated.
* Each row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
* Extra columns pass through unchanged, unless overwritten by an output column with the same name.
* Empty input produces an empty result with the usual schema.

Words, lines and n-grams are compared by 64-bit hashes.
"""

from tripwright.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)
