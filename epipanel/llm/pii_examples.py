"""Synthetic labelled PII examples, for teams that have no annotated corpus.

Each example contains one random value after a context prefix. The non-PII values are hard
negatives that resemble PII, so the model has to learn from checksums and context.
"""

import string
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from epipanel.llm.expressions import let
from epipanel.llm.pii_candidates import luhn_sum

# Each placeholder in a format expands to one random character. `§` expands to the valid Luhn
# check digit, and `¤` to an invalid one.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

_NEUTRAL_PREFIXES = ("", "and then ", "see also ", "it was\n", "in 2019 ", "555-0142 ")
_COMMERCE_PREFIXES = (
    "order ",
    "Invoice no. ",
    "tracking number: ",
    "SKU=",
    "serial ",
    "part ",
    "ticket ",
)
_CARD_FORMATS = (
    "4##############§",
    "5### #### #### ###§",
    "4###-####-####-###§",
    "37## ###### ####§",
)
_PHONE_FORMATS = (
    "(###) ###-####",
    "2##-###-####",
    "8##.###.####",
    "0# ## ## ## ##",
    "0### ### ####",
)
_DATE_FORMATS = ("19##-0#-1#", "1#/0#/19##", "#.#.20##")
_KEY_FORMATS = ("~" * 18, "~" * 32, "~" * 40, "#" + "*" * 23, "#" + "*" * 39)
_SECRET_PREFIXES = (
    "password=",
    "Password: ",
    'token = "',
    "api_key=",
    "secret: ",
    'SECRET_KEY = "',
)

# Each entry is (PII kind or None for negative examples, value formats, context prefixes).
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("%%%%% [at] %%%%%% [dot] com", "%%%.%%%%(at)%%%%%.de"),
        (*_NEUTRAL_PREFIXES, "mail "),
    ),
    (
        "email",
        ("%%%%## at %%%%%% dot org", "%%%%% AT %%%% DOT com"),
        (*_NEUTRAL_PREFIXES, "write to "),
    ),
    (
        "ip",
        ("2001:db8:~~~~:~~~~:~~~~:~~~:~~~~:~~~~", "2a0#:~~~~::~~~~"),
        (*_NEUTRAL_PREFIXES, "client "),
    ),
    ("card", _CARD_FORMATS, ("555-0142 ", "10.0.12.173 ", "in 2019 ", "card 01/2031 ")),
    (
        "card",
        ("4###############", "5### #### #### ####"),
        ("card ", "Visa: ", "card number is "),
    ),
    ("phone", _PHONE_FORMATS, (*_NEUTRAL_PREFIXES[:4], "call ", "Tel. ", "Phone: ")),
    (
        "phone",
        ("+1 (###) ###-####", "+44 ## #### ####", "+1-###-###-####"),
        _NEUTRAL_PREFIXES[:4],
    ),
    (
        "phone",
        ("##########", "0###/######", "### ### ####"),
        ("call me on ", "Telefon: ", "fax "),
    ),
    ("national_id", ("###-##-####",), (*_NEUTRAL_PREFIXES[:4], "SSN ", "SSN: ")),
    (
        "national_id",
        ("#########", "### ## ####"),
        ("SSN: ", "social security number ", "tax ID "),
    ),
    (
        "iban",
        ("DE## #### #### #### #### ##", "GB##^^^^##############"),
        (*_NEUTRAL_PREFIXES, "IBAN: "),
    ),
    (
        "birth_date",
        _DATE_FORMATS,
        ("born on ", "DOB: ", "date of birth ", "geboren am "),
    ),
    ("secret", (*_KEY_FORMATS, "%%%%%%#", "^%%%%##!%", "*" * 12), _SECRET_PREFIXES),
    ("secret", _KEY_FORMATS, ("Bearer ", "the key is ")),
    (
        "secret",
        ("AKIA" + "^#^^" * 4, "AKIA" + "^" * 16, "ghp_#" + "*" * 35),
        _NEUTRAL_PREFIXES,
    ),
    (
        "secret",
        ("sk_live_#" + "*" * 23, "xoxb-############-" + "*" * 24),
        _NEUTRAL_PREFIXES[:3],
    ),
    (
        None,
        ("#" * 9, "#" * 10, "#" * 11, "###-###-####", "###-##-####", "0### ### ####"),
        _COMMERCE_PREFIXES,
    ),
    (
        None,
        ("####", "#" * 8, "#" * 9, "#" * 10, "19##-20##", "2## ### ###"),
        _NEUTRAL_PREFIXES[:4],
    ),
    (
        None,
        ("#" * 12 + "¤", "#" * 15 + "¤", "#### #### #### ###¤", "19## 19## 20#¤"),
        _NEUTRAL_PREFIXES[:4],
    ),
    (
        None,
        ("#.#########", "3##.4##.###.###", "1# 2# 3# 4# 5#", "+#.##", "1#:##:##"),
        _NEUTRAL_PREFIXES[:4],
    ),
    (None, ("978-#-###-#####-#", "##########"), ("ISBN ", "ISBN: ", "$", "total: ")),
    (None, _DATE_FORMATS, (*_NEUTRAL_PREFIXES, "published ", "Updated: ")),
    (
        None,
        _KEY_FORMATS,
        (
            *_NEUTRAL_PREFIXES[:3],
            "commit ",
            "checksum: ",
            "md5=",
            "https://example.org/",
        ),
    ),
    (
        None,
        ("~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~", "%%%%%%_%%%%%%_v#_%%%"),
        (*_NEUTRAL_PREFIXES, "id="),
    ),
    (
        None,
        ("%%%%%%%%", "^%%%%%%", "%%%%%%#", "utf-8-%%%"),
        ("Note: ", "name=", 'class="'),
    ),
    (None, ("%%%% at %%%%%%.com", "%%%%% at %%% dot %%%%%%"), _NEUTRAL_PREFIXES[:4]),
)
_SUFFIXES = (
    "",
    ".",
    ", thanks",
    " and more",
    '" or so',
    "\nNext line",
    " 4000123412341235",
)


def generate_synthetic_examples(spark: SparkSession, repeats: int = 14) -> DataFrame:
    """Generate `repeats` rows of `text` and labelled PII `spans` per format and prefix pair."""
    cases = [
        f"({kind or ''!r}, {fmt!r}, {prefix!r})"
        for kind, formats, prefixes in _EXAMPLE_TEMPLATES
        for fmt, prefix in product(formats, prefixes)
    ]
    templates_df = spark.range(repeats, numPartitions=1).selectExpr(
        "id", f"inline(array({', '.join(cases)})) AS (kind, form, lead)"
    )
    hash_expr = "xxhash64(id, form, lead, place)"
    when_clauses = " ".join(
        f"WHEN '{placeholder}' THEN substring('{charset}', int(pmod({hash_expr}, {len(charset)})) + 1, 1)"
        for placeholder, charset in _PLACEHOLDER_CHARSETS.items()
    )
    chars_expr = f"transform(split(form, ''), (sign, place) -> CASE sign {when_clauses} ELSE sign END)"
    check_digits = let(
        "concat(pmod(-total, 10), pmod(1 - total, 10))",
        total=luhn_sum("translate(value, '§¤', '00')"),
    )
    suffix_expr = f"array{_SUFFIXES!r}[int(id % {len(_SUFFIXES)})]"
    span_expr = (
        "struct(kind, length(lead) AS start, length(lead) + length(form) AS end)"
    )
    return templates_df.withColumn(
        "value", expr(f"array_join({chars_expr}, '')")
    ).selectExpr(
        f"concat(lead, translate(value, '§¤', {check_digits}), {suffix_expr}) AS text",
        f"if(kind = '', array(), array({span_expr})) AS spans",
    )
