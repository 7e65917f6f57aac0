"""Text corpus preprocessing for language model training.

Operators select only the columns they need, so extra input columns never cause name collisions.
Operators that filter or upsample documents preserve the input columns. Null text is treated as an
empty string, and empty input produces an empty result with the usual schema.
"""
