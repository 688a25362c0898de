"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this subpackage.
"""

from quartermark.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
