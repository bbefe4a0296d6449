"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring, mixing and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row gets a result, including duplicates and rows with a null ``doc_id``. Empty input yields empty output.
- Reports return only their own columns and filters preserve the input schema, so extra columns may have any name.

``rollcall.llm.jobs`` applies each operator to a directory of tables. Nothing else in the library imports this package.
"""
