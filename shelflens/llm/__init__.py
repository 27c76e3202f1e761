"""Text preparation for language-model training: filtering, deduplication, scoring, mixing, tokenizing and archiving.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Words are delimited by ASCII whitespace.
- Per-document results have one row per input row, including duplicates. Empty input produces empty output.
- Extra columns are ignored regardless of name. Operators that return input rows pass them through unchanged.
"""

import sys

from shelflens.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
