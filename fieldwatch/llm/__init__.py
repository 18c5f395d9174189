"""Text preparation for LLM training: extraction, filtering, deduplication, search and tokenization.

Operators take DataFrames of documents (`doc_id`, `text`) or web pages (`page_id`, `url`, `html`).
Unless documented otherwise, every operator follows these rules:

- Each input row produces one output row, including duplicate rows and rows with a null ID.
- Null text is treated as empty, and text is never truncated.
- Extra columns are never read, regardless of their names. Filters pass them through unchanged.
- An empty input produces an empty result with the usual schema.
"""

from fieldwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)
