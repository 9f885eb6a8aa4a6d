"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python in the loop."""

from tally.functions.text import (
    DIGITS, SIGNED, TOKEN, WORD, strip_final_cr, split_first, words, tokens,
    signed_long, digit_long, field_at, slice_chars,
)
from tally.functions.guards import check, apply_on_error
