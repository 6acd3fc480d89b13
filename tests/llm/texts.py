"""Synthetic test documents and reference implementations for computing expected results."""

import random
import re
from collections.abc import Iterable

# Extra columns whose names collide with the operators' internal or output columns.
COLLIDING_COLUMNS = (
    "row row_key rank size lane draw word bits role block host site features quality fingerprint "
    "component content text_hash text_sha256 precedence parts results offset words"
).split()
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)
)

_SYLLABLES = "ta re mi lo un er sh ing ou é ß ka pe di so va".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words; short words repeat frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else w for i, w in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    return (
        doc_id,
        text,
        lang,
        source,
        None if text is None else len(text),
        *COLLIDING_COLUMNS,
    )


EDGE_CASE_DOCUMENTS = [
    make_document(1, None),
    make_document(2, "", lang=None),
    make_document(3, " \t\r\n\v\f ", source=None),
    make_document(4, "one"),
    make_document(5, "One  TWO\tthree É é \x1c \U0001f600 \0"),
    make_document(6, "one two three É é \x1c \U0001f600 \0", source="books"),
    make_document(7, generate_text(1, 120), source="books"),
    make_document(7, generate_text(1, 120), source="books"),
    make_document(8, generate_text(1, 120).replace(" ", "  "), lang=None, source=None),
    make_document(9, generate_text(1, 120).replace(" ", " \n"), source=None),
    make_document(10, generate_text(2, 80), source="Zines"),
    make_document(10, generate_text(3, 80), source="Zines"),
    make_document(None, generate_text(2, 80)),
    make_document(None, generate_text(4, 60), source="émail"),
    make_document(-5, generate_text(5, 30_000)),
    make_document(11, replace_words(generate_text(5, 30_000), 29_999)),
    make_document(12, "la " * 300),
    *(
        make_document(100 + n, generate_text(100 + n, 40 + 7 * n), source=f"s{n % 3}")
        for n in range(30)
    ),
]
