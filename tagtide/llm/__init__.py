"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this subpackage.
"""

from tagtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
