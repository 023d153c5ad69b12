"""Column functions: JSON field text, amounts, tokens, timestamps, records, envelopes."""
