"""Column expressions shared by the operators."""

from basketry.functions.hashing import portable_hash, hash_bucket
from basketry.functions.text import tokens_of, keep_token
from basketry.functions.dates import year_of

__all__ = ["portable_hash", "hash_bucket", "tokens_of", "keep_token", "year_of"]
