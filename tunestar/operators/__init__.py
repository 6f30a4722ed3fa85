"""Generic DataFrame operators. Each takes its keys and columns as arguments
and returns a lazy DataFrame, except where a step must materialise data
(dense numbering, staging), which is stated in its docstring."""
from tunestar.operators.dedup import keep_first, keep_last
from tunestar.operators.numbering import dense_ids

__all__ = [
    "dense_ids",
    "keep_first",
    "keep_last",
]
