"""Text corpus preprocessing for language model training.

All operators take a DataFrame of documents with an integer `doc_id` and a `text`, and follow these conventions:

- Null text is treated as empty, and texts are never truncated.
- A *word* is a run of characters other than the ASCII space and U+0009 to U+000D.
- Each input row produces one output row, even with null ids or duplicate rows. Empty input produces empty output.
- Other columns pass through. A result column replaces any input column with the same name.
- Most operators scan their input more than once, so it should be materialized.
"""

from siteatlas.session import register_pickle_by_value

register_pickle_by_value(__name__)
