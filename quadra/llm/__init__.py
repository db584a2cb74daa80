"""Operators that turn a raw text corpus into training data for language models.

The rest of Quadra does not depend on this package.
"""

from quadra import schema
from quadra.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
# Config objects serialized to tasks reference the schema module's exception class.
register_pickle_by_value(schema.__name__)
