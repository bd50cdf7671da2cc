"""Spans that may be personal data, and the features by which a model judges them. All is SQL.

Generators work independently, so their spans overlap: where one pattern swallows a phone number
together with the card number after it, others still propose each of the two. Every pattern takes
linear time and constant stack, however long a run of digits or letters is.
"""

from itertools import groupby
from typing import NamedTuple

from epipanel.llm.expressions import let, prefix_scan

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "birth_date",
    "secret",
)
CONTEXT_LENGTH = 40

# Words that announce each kind of value, and words that announce harmless numbers.
CUES = {
    "email": "e-?mail|mail|contact|write to|reach",
    "ip": "ip|ipv6|host|client|address|from",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "call|phone|tel|mobile|cell|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|tax id|national id",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "birth_date": "born|dob|birth|birthday|geboren|naissance|nacimiento",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer|passwort",
}
NON_PII_CUES = (
    "order|invoice|isbn|version|build|commit|checksum|sha|md5|tracking|sku|serial|part|ticket"
    "|total|population|pages|published|updated"
)


class CandidatePattern(NamedTuple):
    """A pattern for one kind. It is tried only on texts that match `needs`, which is cheaper.

    A match that meets the condition `certain` is personal data whatever the model says.
    """

    kind: str
    needs: str
    pattern: str
    certain: str = "false"


def luhn_sum(digits: str) -> str:
    """The Luhn sum of a short string of digits. That of a valid number ends in 0."""
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)]"
    terms = f"""transform(regexp_extract_all(reverse({digits}), '[0-9]', 0),
        (digit, place) -> if(place % 2 = 0, int(digit), {doubled}))"""
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


_DIGIT = "[0-9]"
_SPELT_OUT = r"[\[(](?:at|AT)[\])]| (?:dot|DOT) "
_OPENS = "(?<![0-9A-Za-z])"
_CLOSES = "(?![0-9A-Za-z])"
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_IS_CARD = f"if(length(digits) BETWEEN 12 AND 19, {luhn_sum('digits')} % 10 = 0, false)"


def _with_boundaries(pattern: str) -> str:
    return f"{_OPENS}(?:{pattern}){_CLOSES}"


CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
        "true",
    ),
    CandidatePattern(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> double(part) <= 255)",
    ),
    CandidatePattern("card", _DIGIT, "[0-9](?:[ -]?[0-9])++", _IS_CARD),
    CandidatePattern(
        "phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 9 AND 15"
    ),
    CandidatePattern(
        "card", _DIGIT, r"(?<![\w.-])\d{4}([ -]?)\d{4,6}\1\d{4,5}(?:\1\d{4})?" + _CLOSES
    ),
    CandidatePattern(
        "phone",
        _DIGIT,
        rf"(?=[+(\d]){_OPENS}(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,5}}\)|\d{{2,5}})"
        rf"(?:[ ./-]?\d{{3,4}}[ .-]?\d{{3,4}}|(?:[ .]\d\d){{4}}){_CLOSES}",
    ),
    CandidatePattern(
        "ip", _DIGIT, r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
    ),
    CandidatePattern(
        "national_id", _DIGIT, _with_boundaries(r"\d{3}([ -]?)\d\d\1\d{4}")
    ),
    CandidatePattern(
        "iban",
        _DIGIT,
        _with_boundaries(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?"),
    ),
    CandidatePattern(
        "birth_date",
        _DIGIT,
        _with_boundaries(r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}"),
    ),
    CandidatePattern(
        "secret", _DIGIT, r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{16,}+"
    ),
    CandidatePattern("secret", "AKIA", _with_boundaries(r"AKIA[A-Z\d]{16}")),
    CandidatePattern("secret", "[=:]", r"(?<=[=:] ?[\x22\x27]?)[\w!#$%&*+@^~-]{6,}+"),
    CandidatePattern(
        "email",
        _SPELT_OUT,
        rf"(?i)(?<!{_LOCAL}){_LOCAL}++(?: ?[\[(]at[\])] ?| at ){_LABEL}"
        rf"(?:(?: ?[\[(]dot[\])] ?| dot |\.){_LABEL})++",
    ),
)


def _preceded_by_cue(words: str) -> str:
    """Whether one of the words stands shortly before the span, with no digit in between."""
    return (
        rf"c.before RLIKE r'(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})[^0-9\n]{{0,16}}\z'"
    )


def _count(characters: str) -> str:
    return f"least(length(regexp_replace(c.value, '[^{characters}]+', '')), 63)"


_CUES_BY_KIND = " ".join(
    f"WHEN '{kind}' THEN {_preceded_by_cue(CUES[kind])}" for kind in PII_KINDS
)

# Whole numbers from 0 to 63 that describe a candidate `c` and its `digits`.
FEATURES = {f"is_{kind}": f"c.kind = '{kind}'" for kind in PII_KINDS} | {
    "length": "least(c.end - c.start, 63)",
    "n_digits": "least(length(digits), 63)",
    "n_capitals": _count("A-Z"),
    "n_small_letters": _count("a-z"),
    "n_spaces": _count(" "),
    "n_colons": _count(":"),
    "passes_luhn": _IS_CARD,
    "has_bracket": r"c.value RLIKE r'[\[(]'",
    "has_plus": "startswith(c.value, '+')",
    "starts_with_zero": "startswith(c.value, '0')",
    "is_grouped_like_phone": r"c.value RLIKE r'^\d{3}([.-])\d{3}\1\d{4}$'",
    "is_grouped_like_id": r"c.value RLIKE r'^\d{3}-\d\d-\d{4}$'",
    "has_key_prefix": "c.value RLIKE '^(AKIA|AIza|gh[pos]_|[sp]k[_-]|xox[abp]-)'",
    "has_usual_domain": "c.value RLIKE '(?i)[^a-z](com|org|net|edu|gov)$'",
    "spells_dot": "c.value RLIKE '(?i)[^a-z]dot[^a-z]'",
    "has_cue": f"CASE c.kind {_CUES_BY_KIND} END",
    "has_harmless_cue": _preceded_by_cue(NON_PII_CUES),
    "is_assigned": r"c.before RLIKE r'[=:] ?[\x22\x27]?\z'",
    "has_currency": r"c.before RLIKE r'(?<![$])[$€£] ?\z' OR c.after RLIKE r'^ ?(€|EUR\b)'",
    "is_inside_number": r"c.before RLIKE r'\d[.,/-]\z' OR c.after RLIKE r'^[.,/-]\d'",
    "is_inside_word": r"c.before RLIKE r'[\w/]\z' OR c.after RLIKE r'^[\w/@]'",
}


def find_candidate_spans(text: str) -> str:
    """The array of all spans proposed in the non-null string named `text`.

    Each has its `kind`, `start` and `end` in code points, whether it `is_certain`, its `value`, and
    some of the text `before` and `after` it, as far as the same generator's next match.
    """
    groups = []
    for needs, generators in groupby(
        CANDIDATE_PATTERNS, lambda generator: generator.needs
    ):
        matches = ", ".join(
            _find_pattern_spans(text, generator) for generator in generators
        )
        groups.append(f"if({text} RLIKE r'{needs}', concat({matches}), array())")
    return f"concat({', '.join(groups)})"


def features() -> str:
    """The array of the `FEATURES` of the candidate named `c`."""
    values = ", ".join(f"int({feature})" for feature in FEATURES.values())
    return let(f"array({values})", digits="regexp_replace(c.value, '[^0-9]+', '')")


def _find_pattern_spans(text: str, generator: CandidatePattern) -> str:
    """SQL has no offsets of matches; they are the running lengths of the gaps and matches."""
    is_certain = let(generator.certain, digits="regexp_replace(value, '[^0-9]+', '')")
    located = let(
        f"""transform(found, (value, i) -> named_struct(
            'kind', '{generator.kind}', 'start', ends[i] - length(value), 'end', ends[i],
            'is_certain', {is_certain}, 'value', value,
            'before', right(gaps[i], {CONTEXT_LENGTH}),
            'after', left(gaps[i + 1], {CONTEXT_LENGTH})))""",
        gaps=f"split({text}, r'{generator.pattern}')",
        steps="transform(found, (value, i) -> length(gaps[i]) + length(value))",
        ends=prefix_scan("steps"),
    )
    found = f"regexp_extract_all({text}, r'{generator.pattern}', 0)"
    return let(f"if(size(found) = 0, array(), {located})", found=found)
