"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenisation.

Unless documented otherwise, an operator returns every input row, including duplicates, with its output
columns added. An output column overwrites any input column of the same name; all other columns pass
through unchanged, regardless of their contents. Invalid UTF-8 bytes are decoded as U+FFFD.

Nothing else in the library imports this package.
"""
