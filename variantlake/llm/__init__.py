"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them."""
