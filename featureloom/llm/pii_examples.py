"""Generate labelled PII examples for an unannotated corpus by injecting synthetic values into its text."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    left,
    length,
    lit,
    map_from_arrays,
    pmod,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from featureloom.functions.values import named

# In a value format, each of these placeholders is replaced with a random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "&": string.digits + "ABCDEF",
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}

LOCAL_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0## #### ####",
    "0### ### ####",
)
PHONES = (*LOCAL_PHONES, "+# (###) ###-####", "+## ### ### ####")
PLAIN_NUMBERS = (
    "##########",
    "#########",
    "########",
    "### ### ###",
    "0### #######",
    "1### ### ####",
)
CARDS = (
    "4###############",
    "4### #### #### ####",
    "52##-####-####-####",
    "6011############",
    "37## ###### #####",
)
LONG_NUMBERS = (
    "1###############",
    "9###############",
    "7### #### #### ####",
    "8###-####-####-####",
)
SOCIAL_SECURITY_NUMBERS = ("###-##-####", "### ## ####")
IBANS = (
    "DE## #### #### #### #### ##",
    "GB##^^^^##############",
    "FR## #### #### #### #### #### ###",
)
DIGESTS = ("%" * 32, "%" * 40, "%" * 64, "&" * 32, "&" * 40)
KEYS = ("*" * 23 + "#", "~~_#" + "*" * 32, "^^^^#" + "^" * 15)
PASSWORDS = ("~~~~~~#!~", "^~~~~##", "**********", "~~~~~~~~", "*#*$****")
EMAILS = (
    "~~~~ [at] ~~~~~~ [dot] com",
    "~~~.~~~~(at)~~~~~.org",
    "~~~~~ at ~~~~~ dot net",
    "~~~é~@~~~~ü.de",
    "~~~~ @ ~~~~~.com",
)
IPV6 = (
    "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%#",
    "2001:%%%::%%%%:%%",
    "fe80::%%%%:%%%:%%%%:%%%%",
)
NON_PII_FORMATS = (
    "##:##:##",
    "#:##:##",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "~~~~~~-~~~~-~~~~~~~~-20##",
    "## @ #.##",
)

PHONE_PREFIXES = (
    "Call ",
    "phone: ",
    "Tel. ",
    "mobile ",
    "Fax: ",
    "Telefon ",
    "contact me on ",
    "my number is ",
)
PASSWORD_PREFIXES = ("password: ", "passwd=", 'DB_PASSWORD="', "secret = '")
SECRET_PREFIXES = (
    'token = "',
    "API_KEY=",
    "password: ",
    "Authorization: Bearer ",
    "secret = '",
    "the key is ",
)
RECORD_PREFIXES = (
    "Order ",
    "invoice no. ",
    "tracking number ",
    "serial: ",
    "SKU ",
    "ISBN ",
    "ref ",
    "timestamp=",
    "build ",
)
DIGEST_PREFIXES = ("", "commit ", "sha256: ", "checksum = ", "md5 ", 'hash = "')

# Each template is (is_pii, prefixes, value formats, suffixes).
EXAMPLE_TEMPLATES = (
    (True, ("",), PHONES, ("", ".")),
    (True, PHONE_PREFIXES, PHONES + PLAIN_NUMBERS, ("", ".")),
    (True, ("", "", "card ", "Visa: ", "card number is "), CARDS, ("", ".")),
    (
        True,
        ("", "SSN ", "social security number: "),
        SOCIAL_SECURITY_NUMBERS,
        ("", "."),
    ),
    (True, ("", "IBAN ", "account: "), IBANS, ("", ".")),
    (True, SECRET_PREFIXES, DIGESTS + KEYS, ("", '"')),
    (True, PASSWORD_PREFIXES, PASSWORDS, ("", '"')),
    (
        True,
        ("mysql://root:", "https://user:"),
        PASSWORDS + KEYS,
        ("@localhost", "@db:5432/shop"),
    ),
    (True, ("", "mail ", "contact: "), EMAILS, ("", ",")),
    (True, ("", "client ", "IP: "), IPV6, ("", ",")),
    (False, RECORD_PREFIXES, LOCAL_PHONES + PLAIN_NUMBERS, ("", ".")),
    (False, RECORD_PREFIXES, CARDS + SOCIAL_SECURITY_NUMBERS + IBANS + KEYS, ("", ".")),
    (False, ("", "about "), PLAIN_NUMBERS, ("", ".", " people")),
    (False, ("", "about "), CARDS + PLAIN_NUMBERS, (" bytes", " ns", " USD", " views")),
    (False, ("",), LONG_NUMBERS, ("", ".")),
    (False, DIGEST_PREFIXES, DIGESTS, ("", '"')),
    (False, ("", "", "call at ", "id: "), NON_PII_FORMATS, ("", ".")),
)

# Prefixes and formats held out from training, so thresholds aren't calibrated only on wording the model has seen.
CALIBRATION_TEMPLATES = (
    (
        True,
        ("cell: ", "Teléfono ", "ring me on "),
        ("### ### ####", "(0##) ###-####", "0###/######"),
        ("", ","),
    ),
    (
        True,
        ("Mastercard ", "tarjeta: ", "paid with "),
        ("55## #### #### ####", "34#############"),
        ("", ","),
    ),
    (
        True,
        ("pwd=", "credential: ", "passphrase = "),
        ("~~~_#" + "*" * 24, "#" + "*" * 27),
        ("", ";"),
    ),
    (
        False,
        ("ticket ", "Bestellung ", "lot "),
        ("### ### ####", "2#########", "2### #### #### ####"),
        ("", ","),
    ),
    (False, ("digest ", "release ", "etag "), ("%" * 48, "%" * 24), ("", ",")),
)


def generate_synthetic_examples(
    docs: DataFrame,
    n_examples: int = 6000,
    seed: int = 0,
    text_col: str = "text",
    n_context_docs: int = 256,
    context_chars: int = 120,
    templates: Sequence[tuple] = EXAMPLE_TEMPLATES,
    reserved: Sequence[tuple] = (),
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and ``spans``, each containing synthetic PII or a hard negative.

    The surrounding context is the first ``context_chars`` characters of ``n_context_docs`` documents, sampled by
    hash and stripped of digits and at signs. If there are no documents, the context is empty. Rows generated from
    the ``reserved`` templates are flagged in the ``reserved`` column.
    """
    all_templates = [*templates, *reserved]
    context = regexp_replace(left(named(text_col), lit(context_chars)), "[0-9@]", "")
    sample = (
        docs.select(context.alias("prose"))
        .dropna()
        .orderBy(xxhash64(lit(seed), "prose"))
        .limit(n_context_docs)
    )
    snippets = [row.prose for row in sample.collect()] or [""]

    def sample_index(size: Column | int, *salts: Column | str) -> Column:
        return pmod(xxhash64(lit(seed), "id", *map(lit, salts)), lit(size)).cast("int")

    def sample_element(options: Column, salt: str) -> Column:
        return get(options, sample_index(F.size(options), salt))

    def fill_placeholder(character: Column, position: Column) -> Column:
        alphabets = map_from_arrays(lit(list(ALPHABETS)), lit(list(ALPHABETS.values())))
        alphabet = coalesce(try_element_at(alphabets, character), character)
        return substr(
            alphabet, sample_index(length(alphabet), "character", position) + 1, lit(1)
        )

    def get_template_field(field_idx: int) -> Column:
        choices = [
            lit(list(template[field_idx]) if field_idx else template[field_idx])
            for template in all_templates
        ]
        return get(array(*choices), sample_index(len(all_templates), "recipe"))

    context = lit(snippets)
    parts = docs.sparkSession.range(n_examples).select(
        get_template_field(0).alias("is_personal"),
        (sample_index(len(all_templates), "recipe") >= len(templates)).alias(
            "reserved"
        ),
        concat(
            sample_element(context, "before"),
            lit(" "),
            sample_element(get_template_field(1), "lead"),
        ).alias("before"),
        array_join(
            transform(
                split(sample_element(get_template_field(2), "form"), ""),
                fill_placeholder,
            ),
            "",
        ).alias("value"),
        concat(
            sample_element(get_template_field(3), "tail"),
            lit(" "),
            sample_element(context, "after"),
        ).alias("after"),
    )
    span = struct(
        length("before").alias("start"),
        (length("before") + length("value")).alias("end"),
    )
    spans = array_compact(array(when(col("is_personal"), span)))
    return parts.select(
        concat("before", "value", "after").alias("text"),
        spans.alias("spans"),
        "reserved",
    )


def generate_training_examples(docs: DataFrame) -> DataFrame:
    """Generate synthetic examples for fitting a detector, with held-out templates for threshold calibration."""
    return generate_synthetic_examples(docs, 7500, reserved=CALIBRATION_TEMPLATES)
