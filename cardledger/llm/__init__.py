"""Text preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
"""

from cardledger.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
