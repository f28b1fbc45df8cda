"""SQL quoting and string normalisation."""

from string import ascii_lowercase, ascii_uppercase

_NON_ASCII = r"[^\x00-\x7F]"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def identifier(name: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def root_lower(text: str) -> str:
    """Lowercase Unicode text independently of the system locale."""
    return f"(lower(({text}) COLLATE UNICODE) COLLATE UTF8_BINARY)"


def _normalise_unicode(text: str, method: str, compatibility: bool) -> str:
    """Normalise non-ASCII text with Spark's bundled ICU library, since Spark has no built-in function for it."""
    reflect_expr = (
        f"reflect('com.ibm.icu.text.Normalizer', '{method}', {text}, {compatibility})"
    )
    return f"IF({text} RLIKE r'{_NON_ASCII}', {reflect_expr}, {text})"


def clean_text(text: str) -> str:
    """Normalise to Unicode NFC, lowercase, collapse repeated spaces and trim."""
    return f"trim(regexp_replace({root_lower(_normalise_unicode(text, 'compose', False))}, ' +', ' '))"


def strip_accents(text: str) -> str:
    """Normalise ligatures and width variants (NFKD), lowercase and remove accents."""
    return rf"regexp_replace({root_lower(_normalise_unicode(text, 'decompose', True))}, r'\p{{Mn}}', '')"
