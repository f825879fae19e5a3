"""Generate weak labels for training the PII model on an unannotated corpus.

Rules label a sample of the corpus. A model trained on those labels alone would only learn the rules, so words
from each sampled text are also used as context for surrogates: random values in formats that the rules miss,
and similar-looking non-PII values as hard negatives. All surrogates are synthetic, not real personal data.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.llm.batches import map_text_chunks
from askmill.llm.frames import sample_texts
from askmill.llm.pii_rules import Span, extract_digits, passes_luhn, rule_spans
from askmill.sources.storage import materialize

MAX_SAMPLED_TEXTS = 2000
MIN_SURROGATES = 2000

_ASSIGNED_SECRET = re.compile(
    r"(?i)(?:token|secret|key|password)[\"']? ?[=:] ?[\"']?((?=[a-z]*+[0-9])[a-z0-9]{16,})"
)

_NAME_CUES = [
    "Mr. ",
    "Mrs. ",
    "Ms. ",
    "Dr. ",
    "Prof. ",
    "my name is ",
    "signed by ",
    "dear ",
]
_RARE_NAME_TEMPLATES = [
    "^ O'^",
    "^ Mc^",
    "^ ^-^",
    "^-^ ^",
    "^ J. ^",
    "! !",
    "^ ^ ^ ^",
    "^ ^ ^ ^ ^",
]

# Each entry is (entity type, cues that may precede the value, value templates). Placeholders: # is a digit,
# ~ a word, ^ a capitalised word, ! an uppercase word, % a number up to 255, & a number above 255 and * a long key.
# An entity type of None marks negative examples.
_SURROGATE_TEMPLATES = [
    (
        "email",
        ["", "", "mail ", "write to "],
        ["~@~.~", "~.~@~.~", "~_~##@~.~.~", "~.##@~#.~.~", "~-~@~-~.~"],
    ),
    (
        "email",
        ["", "", "mail "],
        [
            "~ [at] ~ [dot] ~",
            "~.~ (at) ~ (dot) ~",
            "~ at ~ dot ~",
            "~.~ at ~ dot ~ dot ~",
        ],
    ),
    (
        "email",
        ["", "", "write to "],
        ["~.~ [at] ~ [dot] ~", "~ (at) ~ (dot) ~", "~.~ at ~ dot ~"],
    ),
    (
        "email",
        ["", "", "mail "],
        ["~[at]~[dot]~", "~.~[at]~[dot]~", "~(at)~(dot)~", "~[at]~.~", "~ [at] ~.~"],
    ),
    ("ip", ["", "", "host ", "from "], ["%.%.%.%"]),
    (
        "card",
        ["", "", "card "],
        ["#" * 16, "#### #### #### ####", "####-####-####-####", "#### ###### #####"],
    ),
    (
        "phone",
        ["", "", "call "],
        ["+# (###) ###-####", "+## ## #### ####", "+## ### #######", "+#-###-###-####"],
    ),
    (
        "phone",
        ["", "", "call ", "phone: "],
        ["(###) ###-####", "###-###-####", "###.###.####", "+###########"],
    ),
    (
        "phone",
        ["call ", "phone: ", "tel. ", "fax ", "mobile "],
        ["### #######", "#### ### ####", "## ## ## ## ##"],
    ),
    (
        "secret",
        ['token = "', "api_key=", "secret: ", "password ", "Bearer ", "key '"],
        ["*"],
    ),
    ("name", _NAME_CUES, ["^", "^ ^", "^ ^ ^"]),
    ("name", _NAME_CUES, _RARE_NAME_TEMPLATES),
    (
        None,
        ["", "", "on ", "at "],
        ["####-##-##", "##.##.####", "##/##/####", "##:##:##", "####-####", "####"],
    ),
    (
        None,
        ["", "", "version "],
        [
            "#.#",
            "#.##.#",
            "v#.#.#",
            "#",
            "##",
            "###",
            "#,###.##",
            "## ### ###",
            "# ## ## #",
        ],
    ),
    (
        None,
        ["", "", "order "],
        ["#" * 16, "#### #### #### ####", "########", "###-#-##-######-#"],
    ),
    (
        None,
        ["", "commit ", "checksum ", "build "],
        ["*", "&.%.%.&", "%.&.%.%", "@~", "~#"],
    ),
    (None, ["", "", "the ", "in ", "of ", "is ", "by "], ["^ ^", "^ ^ ^"]),
    (None, ["", "", "the ", "in ", "of ", "is ", "by "], _RARE_NAME_TEMPLATES),
    (None, [""], ["~. ^ ^", "~. ^ ^", "~. ^ ^ ^", "~.\n^ ^", "~, ^ ^"]),
]
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_LABELLED_EXAMPLES_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
)


def _expand_placeholder(symbol: str, rng: random.Random) -> str:
    if symbol in "~^":
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return word.title() if symbol == "^" else word
    if symbol in "#%&":
        return str(rng.randint(*{"#": (0, 9), "%": (0, 255), "&": (256, 999)}[symbol]))
    if symbol == "*":
        alphabet = string.digits + rng.choice(["abcdef", string.ascii_letters])
        return "".join(rng.choices(alphabet, k=rng.choice([20, 24, 32, 40, 64])))
    return symbol


def generate_surrogate(
    context_words: list[str], rng: random.Random
) -> tuple[str, list[Span]]:
    """Return a short text with one synthetic value among random context words, and its span if the value is PII."""
    kind, cues, templates = rng.choice(_SURROGATE_TEMPLATES)
    template = rng.choice(templates)
    while True:
        value = "".join(_expand_placeholder(symbol, rng) for symbol in template)
        if template.count("#") < 12 or passes_luhn(extract_digits(value)) == (
            kind == "card"
        ):
            break
    prefix = "".join(
        f"{word} " for word in rng.choices(context_words, k=rng.randint(0, 2))
    ) + rng.choice(cues)
    closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
    suffix = rng.choice(["", "", ".", ","]) + "".join(
        f" {word}" for word in rng.choices(context_words, k=rng.randint(0, 2))
    )
    return prefix + value + closing_quote + suffix, (
        [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
    )


def _generate_examples(
    text: str, n_surrogates: int
) -> Iterator[tuple[str, list[Span]]]:
    secret_spans = [
        Span("secret", *match.span(1)) for match in _ASSIGNED_SECRET.finditer(text)
    ]
    yield text, rule_spans(text) + secret_spans
    context_words = [
        word for word in text.split() if word.isalpha() and word.islower()
    ] or ["and"]
    rng = random.Random(zlib.crc32(text.encode()))
    yield from (generate_surrogate(context_words, rng) for _ in range(n_surrogates))


def weak_labels(
    docs: DataFrame,
    max_texts: int = MAX_SAMPLED_TEXTS,
    min_surrogates: int = MIN_SURROGATES,
) -> DataFrame:
    """Build ``text`` and ``spans`` training rows for ``fit_pii_model`` from at most ``max_texts`` documents."""
    texts = materialize(sample_texts(docs, max_texts).distinct())
    surrogates_per_text = ceil(min_surrogates / max(1, texts.count()))

    def label_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_generate_examples(text, surrogates_per_text))
                for text in chunk.to_pylist()
            ],
            _LABELLED_EXAMPLES_TYPE,
        )

    return_type = "array<struct<text: string, spans: array<struct<kind: string, start: long, end: long>>>>"
    return texts.select(
        F.inline(map_text_chunks(partial(map, label_chunk), return_type))
    )
