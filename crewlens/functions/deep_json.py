"""Python helpers for parsing arbitrarily nested JSON."""

import json
import json.scanner
import sys
from collections.abc import Callable


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def strict_decoder(parser: Callable[[str], object]) -> json.JSONDecoder:
    """Build a decoder that rejects ``NaN`` and ``Infinity`` and uses ``parser`` for numbers."""
    return json.JSONDecoder(
        parse_int=parser, parse_float=parser, parse_constant=_reject_constant
    )


def walk_json[T](
    document: str, decoder: json.JSONDecoder, visitor: Callable[[object], T]
) -> T:
    """Parse a document and apply a recursive ``visitor``. Raises ``ValueError`` on invalid JSON."""
    try:
        return visitor(decoder.decode(document))
    except RecursionError:
        # Python-to-Python calls don't consume C stack, so with the pure-Python scanner the
        # recursion limit can safely scale with the document length.
        fallback_decoder = strict_decoder(decoder.parse_int)
        fallback_decoder.scan_once = json.scanner.py_make_scanner(fallback_decoder)
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(original_limit + 2 * len(document))
        try:
            return visitor(fallback_decoder.decode(document))
        finally:
            sys.setrecursionlimit(original_limit)
