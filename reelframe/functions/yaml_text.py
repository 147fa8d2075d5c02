"""SQL builders for YAML serialization. Strings are double-quoted to prevent implicit typing."""

# Characters that JSON leaves unescaped, but that YAML forbids or treats as line breaks.
_UNSAFE_CHARS_PATTERN = r"[\x7f-\x9f\u2028\u2029\ufeff\ufffe\uffff]"

# YAML limits implicit keys to 1,024 characters, and escaping can expand one character to six.
_MAX_INLINE_KEY_LENGTH = 160


def indented_newline(depth: int) -> str:
    """Return SQL for a newline followed by the indentation for the given nesting depth."""
    return f"chr(10) || '{'  ' * depth}'"


def quote_string(text: str) -> str:
    """Return SQL that JSON-quotes a string, which is also valid YAML. Null becomes ``null``."""
    return f"trim(BOTH '[]' FROM to_json(array({text})))"


def format_mapping_entry(depth: int, key: str, value: str) -> str:
    """Return SQL for a mapping entry on a new line: the key, a colon, and ``value``."""
    explicit_key = f"'? ' || {quote_string(key)} || {indented_newline(depth)}"
    formatted_key = f"if(length({key}) > {_MAX_INLINE_KEY_LENGTH}, {explicit_key}, {quote_string(key)})"
    return f"{indented_newline(depth)} || {formatted_key} || ':' || {value}"


def lines(array: str, lambda_params: str, line_expr: str) -> str:
    """Return SQL that evaluates ``line_expr`` per array element and concatenates the results."""
    return f"array_join(transform({array}, {lambda_params} -> {line_expr}), '')"


def encode_document(text: str) -> str:
    """Return SQL that escapes unsafe characters and encodes the document as UTF-8.

    Unsafe characters only occur inside quoted strings, where escape sequences are valid.
    """
    segments = f"split({text}, r'(?={_UNSAFE_CHARS_PATTERN})')"
    escaped = r"r'\u' || lpad(hex(ascii(piece)), 4, '0') || substring(piece, 2)"
    return f"binary({lines(segments, '(piece, place)', f'if(place = 0, piece, {escaped})')})"
