"""Operators that turn a raw text corpus into training data: filtering, deduplication, tokenization and packing."""

from cambist.session import register_module_by_value

register_module_by_value(__name__)
