"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text`` column. Other
input columns are preserved unless overwritten by an output column of the same name. Nothing
else in the library depends on this subpackage.
"""

from leadmill.session import register_pickle_by_value

register_pickle_by_value(__name__)
