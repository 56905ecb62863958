"""PII kinds, each with a candidate pattern and three labeling functions.

A vote is a boolean column: true for PII, false for non-PII, null to abstain. The regex labeler
validates a candidate's format and checksum, the gazetteer labeler checks its parts against lookup
lists, and the context labeler checks the preceding words. No pattern has unbounded backtracking or
recursion, so long runs of digits or letters are matched in linear time.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddtape.llm.word_lists import FAMILY_NAMES, GIVEN_NAMES, SENTENCE_OPENERS

LABELERS = ("regex", "gazetteer", "context")

# Honorifics, street suffixes, and words that indicate a place or an organisation.
_TITLES = "mr mrs ms dr prof herr frau mme sr sra".split()
_STREETS = (
    "street st avenue ave road rd boulevard blvd lane ln drive way court place".split()
)
_NON_PERSON_WORDS = (
    "inc ltd corp company university institute city river street license public".split()
)
# Common top-level domains, and file extensions that can be mistaken for them.
_DOMAINS = "com org net edu gov info io br de es fr uk".split()
_EXTENSIONS = "png jpg jpeg gif svg webp js css".split()
# API key prefixes of well-known services.
_KEY_PREFIXES = (
    "AKIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
# Country codes used in IBANs.
_IBAN_COUNTRIES = (
    "AT BE BR CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE TR".split()
)
# Keywords indicating that the following number or code is a non-personal identifier.
_CODE_CUES = (
    "version order invoice serial isbn sku commit checksum hash md5 sha1 sha256".split()
)

Vote = Callable[[Column], Column]


@dataclass(frozen=True)
class PiiKind:
    """A PII entity type. `hint` is a cheap prefilter applied before searching for `pattern`.

    For a `base` kind, the regex labeler's vote is final. Other kinds use the classifier.
    """

    name: str
    hint: str
    pattern: str
    regex: Vote
    gazetteer: Vote
    cues: Iterable[str]
    counter_cues: Iterable[str] = tuple(_CODE_CUES)
    base: bool = False

    def context(self, left_context: Column) -> Column:
        """Vote based on cues in the two words preceding the candidate."""

        def has_cue(words: Iterable[str]) -> Column:
            return left_context.rlike(
                rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?:[\W_]+\p{{L}}+)?[\W_]*\z"
            )

        return F.when(has_cue(self.counter_cues), False).when(has_cue(self.cues), True)


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _make_regex_labeler(
    positive_pattern: str, negative_pattern: str | None = None
) -> Vote:
    """Build a labeler: true on `positive_pattern`, else false on `negative_pattern`, else null."""

    def vote(found: Column) -> Column:
        positive_vote = F.when(found.rlike(positive_pattern), True)
        return (
            positive_vote
            if negative_pattern is None
            else positive_vote.when(found.rlike(negative_pattern), False)
        )

    return vote


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (index % 2 + 1)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(_extract_digits(found)), ""), weight_digit)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)
    return F.when(
        F.length(_extract_digits(found)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(found: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.regexp_replace(found, " ", ""), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _matches_person_gazetteer(found: Column) -> Column:
    words = F.split(F.lower(found), " ")
    has_known_name = F.exists(
        words, lambda word: word.isin(*GIVEN_NAMES, *FAMILY_NAMES)
    )
    return has_known_name & ~F.exists(words, lambda word: word.isin(_NON_PERSON_WORDS))


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_PHONE_CUES = (
    "phone tel telephone mobile cell fax call telefon téléphone teléfono".split()
)

PII_KINDS = (
    PiiKind(
        name="email",
        hint="@",
        # Anchor matches to the start of a character run or to the current search position.
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        regex=lambda found: F.lit(True),
        gazetteer=_make_regex_labeler(
            rf"(?i)\.{_regex_alternation(_DOMAINS)}$",
            rf"(?i)\.{_regex_alternation(_EXTENSIONS)}$",
        ),
        cues="email mail mailto contact courriel correo".split(),
        base=True,
    ),
    PiiKind(
        name="ip",
        hint="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        regex=_make_regex_labeler(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$", ""),
        gazetteer=lambda found: ~found.rlike(r"^(?:0|10|127|255|169\.254|192\.168)\."),
        cues="ip address host client server".split(),
        base=True,
    ),
    PiiKind(
        name="card",
        hint="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9]){13,}+",
        regex=_passes_luhn,
        gazetteer=_make_regex_labeler(
            "^(?:4|5[1-5]|2[2-7]|3[0468]|3[57]|6011|62|65)", ""
        ),
        cues="card visa mastercard amex karte carte tarjeta".split(),
        base=True,
    ),
    PiiKind(
        name="phone",
        hint="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        regex=lambda found: F.length(_extract_digits(found)).between(10, 15),
        gazetteer=_make_regex_labeler(
            r"^\+(?:1|7|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-5])", r"^\+0"
        ),
        cues=_PHONE_CUES,
        base=True,
    ),
    PiiKind(
        name="name",
        hint=r"\p{Lu}\p{Ll}",
        pattern=(
            rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?={_CAPITALISED} \p{{Lu}})"
            rf"(?!(?i){_regex_alternation([*SENTENCE_OPENERS, *_TITLES])} )"
            rf"{_CAPITALISED}(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}(?![\p{{L}}\p{{N}}])"
        ),
        regex=_make_regex_labeler(r" \p{Lu}\. ", r"(?:^| )(\S+) \1(?: |$)"),
        gazetteer=_matches_person_gazetteer,
        cues=[*_TITLES, *"name dear contact patient signed regards sincerely".split()],
        counter_cues="the in at of".split(),
    ),
    PiiKind(
        name="address",
        hint="[0-9]",
        pattern=rf"[0-9](?<!\w.)[0-9]{{0,4}}(?: {_CAPITALISED}){{1,3}} (?i){_regex_alternation(_STREETS)}\b",
        regex=_make_regex_labeler(r" \p{Lu}\p{Ll}+$"),
        gazetteer=_make_regex_labeler(
            "(?i) (?:street|avenue|road|boulevard|lane)$", "(?i) (?:way|court|place)$"
        ),
        cues="address lives live living resides deliver ship".split(),
    ),
    PiiKind(
        name="telephone",
        hint="[0-9]",
        pattern=(
            r"(?=[0-9(])(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,5}[ .-][0-9]{4}\b"
        ),
        regex=_make_regex_labeler(
            r"^(?:\([0-9]+\) ?|[2-9][0-9]{2}[.-])[0-9]+[.-]", "^[0-9]{4} [0-9]{4} "
        ),
        # Toll-free numbers belong to businesses.
        gazetteer=lambda found: F.when(
            found.rlike(r"^\(?8(?:00|33|44|55|66|77|88)\D"), False
        ),
        cues=_PHONE_CUES,
    ),
    PiiKind(
        name="ssn",
        hint="[0-9]",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        regex=lambda found: ~found.rlike("-00-|-0000"),
        # These area numbers were never issued.
        gazetteer=lambda found: F.when(found.rlike("^(?:000|666|9)"), False),
        cues="ssn security".split(),
    ),
    PiiKind(
        name="iban",
        hint="[0-9]",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        regex=_passes_mod_97,
        gazetteer=_make_regex_labeler(f"^{_regex_alternation(_IBAN_COUNTRIES)}", ""),
        cues="iban account konto compte cuenta".split(),
    ),
    PiiKind(
        name="secret",
        hint="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        # Reject hyphenated slugs and plain numbers, which are not secret keys.
        regex=lambda found: ~found.rlike("^[0-9_-]+$") & found.rlike("[A-Za-z0-9]{16}"),
        gazetteer=_make_regex_labeler(f"^{_regex_alternation(_KEY_PREFIXES)}"),
        cues="token secret key apikey password passwd bearer".split(),
    ),
)
