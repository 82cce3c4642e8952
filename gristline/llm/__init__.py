"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and tokenisation.

Document operators read only the `doc_id` and `text` columns, so other input columns cannot collide with their
output columns. Null text is treated as an empty string, and a null ID is treated as a regular ID.
"""
