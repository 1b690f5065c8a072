"""Text preprocessing for language-model training: extract, filter, deduplicate, count and pack.

The operators take DataFrames of documents (``doc_id``, ``text``) or of pages (``page_id``,
``url``, ``html``). Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long texts are never truncated.
- Null ids sort last. Duplicate rows each get their own result.
- An empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, unless an output column of the same name replaces them.
"""
