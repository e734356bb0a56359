"""Training batches for the character tagger, sampled from excerpts with labelled spans.

Excerpts are augmented so the tagger generalises beyond the labelled data. A labelled value may be
replaced with another common format or a non-PII hard negative, or followed by a second PII value.
"""

import random
import re
from collections.abc import Iterator, Sequence

import numpy as np

from carestrata.llm.private_patterns import PII_KINDS, Span

EXAMPLE_LENGTH = 64

# Templates to fill with random digits (#), non-zero digits (%) and hexadecimal digits (~).
_PII_TEMPLATES = {
    "ip": ("%#.#.#.%", "1##.1##.#.%#", "10.%#.1##.2#"),
    "card": (
        "%### #### #### ####",
        "%###-####-####-####",
        "%### ###### #####",
        "%" * 16,
    ),
    "phone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "+%# %# #### ####",
        "+%##########",
    ),
}
_NON_PII_TEMPLATES = (
    *"% %# %## 19## %##### %.# %.## v%.#.# %.#.# %#,###.## $%#.## %#-%# +% [%]".split(),
    *"20##-0%-1# 1#.0%.20## %/1#/20## 1#:0# 19##-20## (20##)".split(),
    *(
        "~" * 8,
        "~" * 32,
        "% + %",
        "@team",
        "at home",
        "www.example.org",
        "notes.txt",
        "e.g.",
    ),
)
_EMAIL_SEPARATORS = (
    ("@", "."),
    (" [at] ", " [dot] "),
    ("(at)", "."),
    ("[at]", "."),
    (" @ ", "."),
)
_DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "de", "fr", "es", "co.uk", "io")
_PLACEHOLDER_CHARACTERS = {"#": "0123456789", "%": "123456789", "~": "0123456789abcdef"}

# Normalise all digits to one symbol and all letters to another. Otherwise the tagger would overfit
# to the language and domain names of its small training set.
_SYMBOLS = bytes(
    (
        ord("a")
        if byte >= 0x80 or chr(byte).isalpha()
        else ord("0") if chr(byte).isdigit() else byte
    )
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def encode_symbols(text: str) -> bytes:
    """Encode text as one tagger input symbol per code point."""
    return text.encode().translate(_SYMBOLS, _CONTINUATION_BYTES)


def _fill_random_template(templates: Sequence[str], rng: random.Random) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_CHARACTERS.get(char, char))
        for char in rng.choice(templates)
    )


def _generate_variant(kind: str, value: str, rng: random.Random) -> str:
    if kind in _PII_TEMPLATES:
        return _fill_random_template(_PII_TEMPLATES[kind], rng)
    names = re.findall(r"[A-Za-z]+", value) or [value]
    at, dot = rng.choice(_EMAIL_SEPARATORS)
    local_part = rng.choice("._").join(rng.choices(names, k=rng.randint(1, 2)))
    return f"{local_part}{at}{rng.choice(names)}{dot}{rng.choice(_DOMAIN_SUFFIXES)}"


def _encode_tags(kind: str, value: str) -> bytes:
    begin_tag = 2 * PII_KINDS.index(kind) + 1
    return bytes([begin_tag] + [begin_tag + 1] * (len(value) - 1))


def _augment_span(kind: str, value: str, rng: random.Random) -> tuple[str, bytes]:
    draw = rng.random()
    if draw < 0.2:
        non_pii_value = _fill_random_template(_NON_PII_TEMPLATES, rng)
        return non_pii_value, bytes(len(non_pii_value))
    if draw < 0.55:
        value = _generate_variant(kind, value, rng)
    elif draw < 0.7:
        extra_kind = rng.choice(list(_PII_TEMPLATES))
        extra_value = _fill_random_template(_PII_TEMPLATES[extra_kind], rng)
        return f"{value} {extra_value}", _encode_tags(kind, value) + bytes(
            1
        ) + _encode_tags(extra_kind, extra_value)
    return value, _encode_tags(kind, value)


def _build_example(
    text: str, spans: Sequence[Span], rng: random.Random
) -> tuple[bytes, bytes]:
    """Return symbols and tags for an augmented excerpt, cropped without splitting a span."""
    symbols, tags, prev_end = b"", b"", 0
    for kind, start, end in spans:
        value, value_tags = _augment_span(kind, text[start:end], rng)
        symbols += encode_symbols(text[prev_end:start] + value)
        tags += bytes(start - prev_end) + value_tags
        prev_end = end
    left_padding = rng.randrange(8)
    symbols = b" " * left_padding + symbols + encode_symbols(text[prev_end:])
    tags = (bytes(left_padding) + tags).ljust(len(symbols) + EXAMPLE_LENGTH + 1, b"\0")

    def is_inside_span(position: int) -> bool:
        return tags[position] > 0 and tags[position] % 2 == 0

    for _ in range(20):
        start = rng.randrange(max(len(symbols) + 8 - EXAMPLE_LENGTH, 1))
        if not is_inside_span(start) and not is_inside_span(start + EXAMPLE_LENGTH):
            window = slice(start, start + EXAMPLE_LENGTH)
            return symbols[window].ljust(EXAMPLE_LENGTH), tags[window]
    return b" " * EXAMPLE_LENGTH, bytes(EXAMPLE_LENGTH)


def generate_training_batches(
    excerpts: Sequence[tuple[str, Sequence[Span]]], batch_size: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (symbols, tags) batches of shape [step, example] indefinitely.

    Each excerpt's spans must be sorted and non-overlapping.
    """
    rng = random.Random(seed)
    while excerpts:
        examples = [
            _build_example(*excerpt, rng)
            for excerpt in rng.choices(excerpts, k=batch_size)
        ]
        arrays = (
            np.frombuffer(b"".join(sequences), np.uint8) for sequences in zip(*examples)
        )
        yield tuple(
            array.reshape(batch_size, -1).T.astype(np.intp, order="C")
            for array in arrays
        )
