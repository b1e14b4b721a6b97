"""Training data for unlabelled corpora, generated by injecting synthetic PII and hard negatives into real text."""

from __future__ import annotations

import re
import string
from random import Random

from jobaugur.llm.pii_rules import KINDS, Span, luhn_remainder, find_rule_spans

# In these formats, # is a placeholder for a random digit.
_PHONE_FORMATS = (
    "+# (###) ###-####",
    "+# ### ### ####",
    "+## ### #######",
    "+## # ## ## ## ##",
    "+###########",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "(0##) #### ####",
)
_HARD_NEGATIVE_FORMATS = (
    "#",
    "##",
    "####",
    "######",
    "####-##-##",
    "##/##/####",
    "##:##:##",
    "#.##.#",
    "v#.#",
    "$#,###.##",
    "##.#%",
    "(####)",
    "####-####",
    "+##",
)
# Standard forms of "@" and ".", and the obfuscated forms used to hide email addresses from crawlers.
_EMAIL_SEPARATORS = (
    ("@", "."),
    ("@", "."),
    (" [at] ", " [dot] "),
    ("[at]", "."),
    ("(at)", "(dot)"),
    (" (at) ", "."),
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk")
_NAME = re.compile(r"[a-z]{2,12}")
_CHARS_BETWEEN_VALUES = 70


def inject_synthetic_examples(text: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic values between the words of ``text`` and return the augmented text and its PII spans."""
    rng = Random(seed)
    names = _NAME.findall(text.lower()) or ["name"]
    augmented, spans, cursor = "", [], 0
    rule_spans = find_rule_spans(text)
    while True:
        insert_at = text.find(" ", cursor + rng.randrange(2 * _CHARS_BETWEEN_VALUES))
        insert_at = len(text) if insert_at < 0 else insert_at
        for span in rule_spans:
            if cursor <= span.start < insert_at:
                insert_at = max(insert_at, span.end)
                spans.append(
                    Span(
                        span.kind,
                        span.start - cursor + len(augmented),
                        span.end - cursor + len(augmented),
                    )
                )
        augmented = augmented + text[cursor:insert_at]
        cursor = insert_at
        for _ in range(rng.choice((1, 1, 1, 1, 2))):
            kind = rng.choice((*KINDS, "email", None, None))
            value = generate_synthetic_value(kind, rng, names)
            augmented += rng.choice((" ", " ", " ", " ", "\n", ": "))
            if kind:
                spans.append(Span(kind, len(augmented), len(augmented) + len(value)))
            augmented += value + rng.choice(("", "", "", "", ",", ".", "!"))
        if cursor == len(text):
            return augmented, spans


def generate_synthetic_value(kind: str | None, rng: Random, names: list[str]) -> str:
    """Generate a random PII value of the given ``kind``, or a hard negative that resembles PII if ``kind`` is None."""
    if kind == "email":
        at, dot = rng.choice(_EMAIL_SEPARATORS)
        suffix = rng.choice(
            (
                "",
                _fill_random_digits("##", rng),
                _fill_random_digits(".##", rng),
                rng.choice("._-") + rng.choice(names),
            )
        )
        hosts = [
            rng.choice(names) + rng.choice(("", "", _fill_random_digits("#", rng)))
            for _ in range(rng.choice((1, 1, 2)))
        ]
        return (
            rng.choice(names)
            + suffix
            + at
            + dot.join([*hosts, *rng.choice(_TOP_LEVEL_DOMAINS).split(".")])
        )
    if kind == "ip":
        if rng.random() < 0.25:
            return ":".join(f"{rng.getrandbits(16):x}" for _ in range(8))
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        payload = _fill_random_digits("#" * rng.choice((14, 15, 15, 15)), rng)
        digits = payload + str(-luhn_remainder(payload + "0") % 10)
        return rng.choice(("", "", " ", "-")).join(
            digits[start : start + 4] for start in range(0, len(digits), 4)
        )
    if kind == "phone":
        return _fill_random_digits(rng.choice(_PHONE_FORMATS), rng)
    name, other_name = rng.choices(names, k=2)
    digest = "".join(rng.choices(string.hexdigits[:16], k=rng.choice((8, 32, 40))))
    domain = f"{name}.{rng.choice(_TOP_LEVEL_DOMAINS)}"
    hard_negatives = (
        f"@{name}",
        domain,
        f"{name}.{other_name}",
        f"[{name}]",
        f"({name})",
        digest,
    )
    return (
        rng.choice(hard_negatives)
        if rng.random() < 0.4
        else _fill_random_digits(rng.choice(_HARD_NEGATIVE_FORMATS), rng)
    )


def _fill_random_digits(template: str, rng: Random) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in template
    )
