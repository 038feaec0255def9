"""Text corpus preprocessing for language model training.

Documents are rows with an integer `doc_id` and a `text` column. Operators read only the columns
they specify, so extra columns never cause name collisions. Operators that filter or duplicate rows
preserve all input columns. Each text is processed in full, so task memory scales with the longest
document. Empty input produces empty output. Nothing else in the library depends on this package.
"""
