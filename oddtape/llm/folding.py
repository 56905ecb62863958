"""Normalize obfuscated spellings that would otherwise evade lexicon matching."""

import re
import unicodedata

# Map Cyrillic, Greek and extended Latin homoglyphs to their ASCII equivalents.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "abekmhopctyxsij")),
    **dict(zip("авекмнорстухѕіјһӏԁԛԝ", "abekmhopctyxsijhldqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεικνορτυχω", "abeikvoptuxw")),
    **dict(zip("ıłøɑɡ", "iloag")),
}
# Map leetspeak digits and symbols to the letters they replace.
_DIGIT_TO_LETTER = dict(zip("01345789", "oieastbg"))
_SYMBOL_TO_LETTER = str.maketrans("!$@", "isa")

_NUMBER = re.compile(r"[0-9](?<![\w$@][0-9])[0-9]*(?![\w$@])")
_SYMBOLS_AS_LETTERS = re.compile(
    r"""[!$@] (?<! [!$@]{2}) (?:
        (?<= \w!) (?= \w)                        # within a word
      | (?<= [$@]) [$@]? (?= [^\W\d])            # before a letter
      | (?<= [^\W\d]\$) \$? (?! \$)              # at a word's end
    )""",
    re.VERBOSE,
)


class TextNormalizer(dict):
    """Normalizes text, caching the translation of each character."""

    def __call__(self, text: str) -> list[str]:
        """Split `text` into normalized lower-case words.

        Homoglyphs become Latin letters, accents and invisible characters are removed, and digits
        and symbols within a word become the letters they resemble. Standalone numbers are dropped.
        """
        text = _NUMBER.sub(" ", text)
        text = _SYMBOLS_AS_LETTERS.sub(
            lambda match: match[0].translate(_SYMBOL_TO_LETTER), text
        )
        return text.translate(self).split()

    def __missing__(self, codepoint: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(codepoint))
        self[codepoint] = (
            " "
            if "\N{FRACTION SLASH}" in decomposed
            else "".join(map(_normalize_char, decomposed))
        )
        return self[codepoint]


def _normalize_char(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return ""
    if category[0] not in "LMN":
        return " "
    lowered = character.lower()
    return (
        _HOMOGLYPHS.get(character)
        or _HOMOGLYPHS.get(lowered)
        or _DIGIT_TO_LETTER.get(lowered, lowered)
    )
