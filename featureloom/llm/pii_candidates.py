"""SQL expressions that generate candidate PII spans and extract their format and context features.

All expressions operate on a single row, so no text is shuffled. All patterns run in linear time and
without recursion, even on arbitrarily long runs of digits or letters.
"""

from __future__ import annotations

from dataclasses import dataclass

CONTEXT_CHARS = 32

# Words preceding a span that indicate personal data, a credential, or a non-PII number.
PERSONAL_CUES = (
    "call|phone|my number|reach|tel|telefon|téléphone|teléfono|mobile|cell|fax|contact|card|karte|carte|tarjeta"
    "|visa|mastercard|amex|ssn|social security|iban|account|konto|compte|cuenta|ip|client|address|mail|email"
)
SECRET_CUES = "token|secret|password|passwd|pwd|key|apikey|bearer|auth|credential"
NON_PII_CUES = (
    "order|invoice|tracking|serial|sku|part|isbn|issn|doi|ref|ticket|version|build|release|commit|sha|md|checksum|hash"
    "|digest|uuid|timestamp|epoch|total|price|population|page|pages|date|bestellung|commande|pedido"
)
# Words following a span that indicate a quantity.
UNITS = "bytes|kb|mb|gb|ms|ns|seconds|km|kg|usd|eur|dollars|euros|people|views|rows"


def bind(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Spark would otherwise recompute it inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combine: str) -> str:
    """Build SQL for the running sums or maxima of non-negative integers, using the two-operand template ``combine``.

    The scan takes log n steps. Each combines every element with an earlier one, doubling the distance each time.
    """
    step = combine.format(
        "item", "coalesce(get(partial, place - shiftleft(1, doubling)), 0)"
    )
    step_indices = "sequence(0, int(log2(greatest(size(items), 1))))"
    scan = f"aggregate({step_indices}, items, (partial, doubling) -> transform(partial, (item, place) -> {step}))"
    return bind("items", f"cast({values} AS array<int>)", scan)


DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERMS = "(digit, place) -> if(place % 2 = 0, int(digit), int(digit) * 2 - if(digit > '4', 9, 0))"
_LUHN_SUM = f"aggregate(transform(split(reverse({DIGITS}), ''), {_LUHN_TERMS}), 0, (total, term) -> total + term)"
IS_CARD_NUMBER = f"if(length({DIGITS}) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)"
IS_PHONE_NUMBER = f"length({DIGITS}) BETWEEN 9 AND 15"
IS_IP_ADDRESS = r"forall(split(value, r'\.'), part -> part RLIKE r'^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z')"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that generates non-overlapping candidate spans of one ``kind``, from left to right.

    It runs only on texts that pass the prefilter named by ``clue``. ``proof`` is an optional SQL predicate that
    validates each match's ``value``: matches that pass are PII regardless of the model, and the rest are dropped.
    Without a ``proof``, the model scores every match.
    """

    kind: str
    clue: str
    pattern: str
    proof: str | None = None


# Cheap predicates that let some generators skip a text entirely.
PREFILTERS = {
    "at_sign": "contains(text, '@')",
    "spelled_at": "contains(text, '[at]') OR contains(text, '(at)') OR contains(text, ' dot ')",
    "digit": "text RLIKE '[0-9]'",
    "assignment": "contains(text, '=') OR contains(text, ':')",
}

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
# Matches the position after an assignment like ``password=``. The first two lookbehinds only reject most positions early.
_SECRET_ASSIGNMENT = (
    r"(?<=[=: \x22\x27])(?<=[=:].{0,2})"
    r"(?<=(?i:password|passwd|passphrase|pwd|secret|token|[_-]key|apikey)[\x22\x27]? ?[=:] ?[\x22\x27]?)"
)

GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "true",
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", IS_IP_ADDRESS
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++", IS_CARD_NUMBER),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", IS_PHONE_NUMBER),
    CandidateGenerator(
        "email",
        "at_sign",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++ ?@ ?[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    ),
    CandidateGenerator(
        "email",
        "spelled_at",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?: ?[\[(]at[\])] ?| at (?={_DOMAIN_LABEL}{_OBFUSCATED_DOT}))"
        rf"{_DOMAIN_LABEL}(?:(?:\.|{_OBFUSCATED_DOT}){_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<![0-9A-Za-z.])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![0-9A-Za-z+.])(?:\+[0-9]{1,3}[ .-]?)?(?:\(?[0-9]{2,5}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
        r"|[0-9]{2}(?:[ .][0-9]{2}){4})(?![0-9A-Za-z]|\.[0-9])",
    ),
    CandidateGenerator(
        "ssn",
        "digit",
        r"(?<![0-9A-Za-z-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9]{1,3})?(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "secret",
        "digit",
        r"(?<![0-9A-Za-z_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[0-9A-Za-z_-]{20,}+",
    ),
    CandidateGenerator(
        "secret",
        "assignment",
        rf"{_SECRET_ASSIGNMENT}[^\s\x22\x27,;=:]{{3,}}[^\s\x22\x27,;=:.]",
    ),
    CandidateGenerator(
        "secret", "at_sign", r"(?<=:)(?<=://[^\s/:@]{1,64}:)[^\s/@]{1,128}+(?=@)"
    ),
)
PII_TYPES = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))


def _cue_feature_sql(words: str) -> str:
    return rf"int(lower(span.before) RLIKE r'(?<!\p{{L}})(?:{words})(?!\p{{L}})')"


def _count(char_class: str) -> str:
    return f"regexp_count(span.value, r'[{char_class}]')"


# Model features, as SQL expressions over a candidate bound to ``span``.
FEATURES = {
    "generator": "span.generator",
    "length": "length(span.value)",
    "digits": _count("0-9"),
    "capitals": _count("A-Z"),
    "letters_beyond_hex": _count("G-Zg-z"),
    "spaces": _count(" "),
    "dashes": _count("-"),
    "dots": _count("."),
    "colons": _count(":"),
    "phone_marks": _count("+()"),
    "passes_luhn": f"int({bind('value', 'span.value', IS_CARD_NUMBER)})",
    "has_card_prefix": "int(span.value RLIKE '^(?:3[47]|4|5[1-5]|6011|65)')",
    "has_trunk_prefix": r"int(span.value RLIKE r'^\(?0')",
    "personal_cue": _cue_feature_sql(PERSONAL_CUES),
    "secret_cue": _cue_feature_sql(SECRET_CUES),
    "impersonal_cue": _cue_feature_sql(NON_PII_CUES),
    "is_assigned": r"int(span.before RLIKE r'[=:]\s*[\x22\x27]?\z')",
    "has_unit": rf"int(lower(span.after) RLIKE r'^ ?(?:{UNITS})(?!\p{{L}})')",
}

STATIC_CUE_FEATURES = ("personal_cue", "secret_cue", "impersonal_cue", "has_unit")

# Hashes of the two words before a candidate and the word after it.
CONTEXT_WORDS = r"""array_union(
    transform(slice(reverse(regexp_extract_all(lower(span.before), r'\p{L}++', 0)), 1, 2), word -> hash(word, 0)),
    transform(slice(regexp_extract_all(lower(span.after), r'\p{L}++', 0), 1, 1), word -> hash(word, 1)))"""


def _candidate_spans_sql(generator_id: int, generator: CandidateGenerator) -> str:
    """Build SQL for one generator's candidates, deriving offsets from the lengths of matches and the gaps between them."""
    pattern = f"r'{generator.pattern}'"
    ends = prefix_scan_sql(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))", "{} + {}"
    )
    candidate = f"""named_struct(
        'kind', '{generator.kind}', 'start', ends[i] - length(value), 'end', ends[i], 'generator', {generator_id},
        'proven', {generator.proof or "false"}, 'value', value,
        'before', right(gaps[i], {CONTEXT_CHARS}), 'after', left(gaps[i + 1], {CONTEXT_CHARS}))"""
    spans = bind(
        "gaps",
        f"split(text, {pattern})",
        bind("ends", ends, f"transform(found, (value, i) -> {candidate})"),
    )
    filtered_spans = (
        f"filter({spans}, span -> span.proven)" if generator.proof else spans
    )
    matches = bind(
        "found",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"if(size(found) > 0, {filtered_spans}, array())",
    )
    return f"if(clues.{generator.clue}, {matches}, array())"


def candidates() -> str:
    """Build SQL for all generators' candidates in the ``text`` column, which must be non-null. Spans may overlap."""
    prefilters = ", ".join(
        f"'{name}', {predicate}" for name, predicate in PREFILTERS.items()
    )
    span_arrays = ", ".join(
        _candidate_spans_sql(generator_id, generator)
        for generator_id, generator in enumerate(GENERATORS)
    )
    return bind("clues", f"named_struct({prefilters})", f"concat({span_arrays})")


def features() -> str:
    """Build SQL for the feature array of a candidate bound to ``span``."""
    return f"array({', '.join(FEATURES.values())})"
