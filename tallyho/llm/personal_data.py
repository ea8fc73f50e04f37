"""Personal data in free text.

Patterns propose spans, checksums (Luhn for cards, mod-97 for bank accounts)
confirm them and words nearby raise their score. E-mail addresses, IP
addresses, cards and phone numbers are reported whenever they are valid;
account and social security numbers only with a high enough score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read_table
from tallyho.llm.spans import Pattern, span_digest, with_spans

BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _bytes_at_most_255(match: Column) -> Column:
    return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & F.coalesce(F.call_function("luhn_check", digits), F.lit(False))


def mod97(account: Column) -> Column:
    """Remainder by 97 of an account number, its first four characters moved to the end and A-Z read as 10-35."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    value = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c < "A", 10).otherwise(100) + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c)))


# Length of an account number by country. Other countries' may have any length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban() -> str:
    """Account numbers in groups of four, cut at their country's length, so that a word behind them is not taken along."""
    known = "|".join(" ".join(IBAN_LENGTHS.values()).split())
    kinds = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        kinds.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}")
    kinds.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


# Possessive quantifiers keep long runs linear. \G lets a match begin right
# behind the one before it, where the run's first character is already taken.
PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        score=0.7,
        context="(?i)mail|contact|write to",
    ),
    Pattern(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        valid=_bytes_at_most_255,
        score=0.6,
        context=r"(?i)\bip\b|address|host|server",
    ),
    Pattern("card", r"[0-9](?:[\x20-]?+[0-9]){11,}+", "[0-9][ -]?[0-9]", valid=_card, score=0.7, context="(?i)card|visa|credit|pay"),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        valid=lambda m: F.length(_digits(m)).between(9, 15),
        score=0.6,
        context="(?i)phone|call|tel|mobile|fax",
    ),
    Pattern(
        "iban",
        _iban(),
        "[A-Z]{2}[0-9]{2}",
        valid=lambda m: mod97(m) == 1,
        score=0.6,
        context="(?i)iban|account|bank|konto|transfer",
        least=0.5,
    ),
    Pattern(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "[0-9]-[0-9]{2}-[0-9]",
        score=0.3,
        context=r"(?i)\bssn\b|social security",
        least=0.5,
    ),
)


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, the personal data in each text: start, end, kind and score.

    Works row by row: repeated rows and ids, nulls in other columns and extra
    columns pass through unchanged. Null and empty texts have no spans.
    """
    return with_spans(df, PATTERNS, text)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, hash and list of the personal data in every document."""
    return span_digest(find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")), BASE_KINDS)
