"""Translation table from every Unicode decimal digit to its ASCII digit.

Spark's string-to-integer cast reads ASCII digits only, while the integer
rule of the engine accepts any character of Unicode category Nd, read by its
value (Arabic-Indic, full-width, Devanagari, mathematical digits and so on).
The table is derived from the Unicode database that ships with Python, so it
is built by rule rather than written out, and is applied on the JVM with
``translate``.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache


@lru_cache(maxsize=1)
def decimal_digit_translation() -> tuple[str, str]:
    """Return ``(non_ascii_digits, ascii_values)`` for ``F.translate``."""
    source: list[str] = []
    target: list[str] = []
    for code in range(128, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)
