"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. In all operators, null text is treated
as empty, words are delimited by ASCII whitespace, and empty input produces empty output.
Extra columns never affect an operator, regardless of their names: reports drop them, and filters
pass them through unchanged.

The rest of starsift does not depend on this package.
"""
