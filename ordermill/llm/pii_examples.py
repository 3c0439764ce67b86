"""Generate labelled spans for training the PII tagger on an unannotated corpus.

Corpus passages are weakly labelled with the regex patterns. Synthetic values are then inserted between
their words: PII, including formats that the patterns miss, and non-PII values as negative examples.
All inserted values are randomly generated, not real personal data.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from ordermill.llm.pii_patterns import Span, pattern_spans

# Template syntax: {d3} is three digits, {w2-9} is two to nine letters, etc.; «» delimit the labelled span.
_ALPHABETS = {
    "d": string.digits,
    "w": string.ascii_lowercase,
    "W": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "k": string.ascii_letters + string.digits,
}
_FIELD_PATTERN = re.compile(r"\{(\w)(\d+)(?:-(\d+))?\}")
_PII_TEMPLATES = {
    "email": (
        "«{w2-10}@{w3-9}.{w2-3}»",
        "«{w2-8}.{w2-9}@{w3-9}.{w2-3}»",
        "«{w2-9}.{d1-4}@{w3-6}{d0-1}.{w3-8}.{w2-3}»",
        "«{w3-9}[at]{w3-8}[dot]{w2-3}»",
        "«{w3-9}{d0-2}[at]{w3-8}.{w2-3}»",
    ),
    "ip": (
        "«{d1-3}.{d1-3}.{d1-3}.{d1-3}»",
        "«{h4}:{h1-4}:{h1-4}:{h1-4}:{h1-4}:{h1-4}:{h1-4}:{h1-4}»",
    ),
    "card": ("«{d15-16}»", "«{d16}»", "«{d4} {d4} {d4} {d4}»", "«{d4}-{d4}-{d4}-{d4}»"),
    "phone": (
        "«+{d1-2} ({d3}) {d3}-{d4}»",
        "«+{d2} {d2-3} {d3-4} {d4}»",
        "«({d3}) {d3}-{d4}»",
        "«{d3}-{d3}-{d4}»",
    ),
    "secret": (
        '{w3-8} = "«{h32-40}»"',
        '{W3-8} = "«{H32-40}»"',
        "{w3-6}_{w3-6}=«{k12-20}{d1}{k12-16}»",
        "{w3-8}: «{h32-40}»",
    ),
}
_NON_PII_TEMPLATES = (
    "{d1-6}",
    "{d1-2}.{d1-2}",
    "{d1}.{d1-2}.{d1-2}",
    "{d4}-{d2}-{d2}",
    "{d1-2}/{d1-2}/{d4}",
    "{d2}:{d2}",
    "{d1-3},{d3}.{d2}",
    "({d4})",
    "[{d1-2}]",
    "{d1-4}-{d1-4}",
    "{W2-4}-{W2} {d1}.{d1}",
    '{w3-8} = "{w3-12}"',
    "{w3-8}: {w12-28}",
    "{W3-14} {W2-9}",
    "{w3-8}.{w2-3}",
)
_SUFFIXES = (
    "",
    "",
    "",
    "",
    ".",
    ",",
    ".\n",
    "\n",
    "!!",
    "?",
    ";",
    ")",
    "***",
    "%",
    " |",
)


def _fill_template(template: str, rng: Random) -> str:
    def generate_field(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return _FIELD_PATTERN.sub(generate_field, template)


def generate_labelled_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `count` (text, spans) examples by interleaving passage snippets with synthetic values."""
    rng, examples = Random(seed), []
    passages = [*passages, _fill_template("{w1-9} " * 40, rng)]
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 8)):
            words = rng.choice(passages).split(" ")
            start = rng.randrange(len(words))
            snippet = " ".join(
                [*words[start : start + rng.choice((0, 1, 2, 4, 6, 20))], ""]
            )
            spans += [
                Span(kind, len(text) + a, len(text) + b)
                for kind, a, b in pattern_spans(snippet)
            ]
            text += snippet
            kind = rng.choice([*_PII_TEMPLATES, None, None, None])
            value = _fill_template(
                rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)), rng
            )
            if kind:
                spans.append(
                    Span(
                        kind,
                        len(text) + value.index("«"),
                        len(text) + value.index("»") - 1,
                    )
                )
            text += (
                value.replace("«", "").replace("»", "") + rng.choice(_SUFFIXES) + " "
            )
        examples.append((text[:-1], spans))
    return examples
