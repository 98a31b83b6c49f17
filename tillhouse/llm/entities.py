"""PII detection and format-preserving surrogate generation for each entity kind.

A mention's ``value`` is normalized, so differently formatted mentions resolve to the same entity.
"""

import hmac
import string
import unicodedata
from collections.abc import Iterator
from itertools import chain, repeat
from random import Random
from typing import NamedTuple

import regex


class Mention(NamedTuple):
    """A character span ``[start, stop)`` that refers to an entity, with its ``kind`` and normalized ``value``."""

    start: int
    stop: int
    kind: str
    value: str


class _ScriptProfile(NamedTuple):
    """A script's common given names, plus the letters and gendered suffixes used to generate synthetic names."""

    female_name: list[str]
    male_name: list[str]
    consonants: str
    vowels: str
    endings: dict[str, str]


SCRIPT_PROFILES = {
    "LATIN": _ScriptProfile(
        "alice ana anna barbara camille carmen claire elena elizabeth emily emma hannah isabel jane jennifer jessica "
        "julia karen laura linda lucía maria marie mary olivia patricia sarah sofia sophie susan ursula".split(),
        "andrew antoine bob carlos charles daniel david diego george hans jacques james javier john josé joseph juan "
        "klaus luis michael miguel paul pedro peter pierre richard robert stefan thomas william wolfgang".split(),
        "bdfgklmnprstvz",
        "aeiou",
        {"female_name": "na", "male_name": "rd", "family_name": "n"},
    ),
    "CYRILLIC": _ScriptProfile(
        "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
        "александр алексей андрей владимир дмитрий иван михаил николай павел пётр сергей".split(),
        "бвгдзклмнпрст",
        "аеиоу",
        {"female_name": "на", "male_name": "слав", "family_name": "н"},
    ),
    "GREEK": _ScriptProfile(
        "αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία".split(),
        "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
        "βγδκλμνπρτ",
        "αειο",
        {"female_name": "νία", "male_name": "νός", "family_name": "τ"},
    ),
    "CJK": _ScriptProfile(
        [],
        [],
        "王李张刘陈杨黄赵吴周",
        "文明华春晓永嘉思",
        {"female_name": "芳", "male_name": "强"},
    ),
}
# Honorifics, keyed by the kind of name they precede. Chinese honorifics follow the name instead.
_TITLES = {
    "female_name": "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа госпожа Κυρία κυρία 女士 小姐".split(),
    "male_name": "Herr Monsieur Mr Señor Sr Господин господин Κύριος κύριος 先生".split(),
    "family_name": "Dr Prof".split(),
}
_KIND_BY_TITLE = {title: kind for kind, titles in _TITLES.items() for title in titles}
_KIND_BY_GIVEN_NAME = {
    name: kind
    for script in SCRIPT_PROFILES.values()
    for kind in ("female_name", "male_name")
    for name in getattr(script, kind)
}
_NAME_PREFIXES = "|".join(
    [
        *_KIND_BY_TITLE,
        *map(str.title, _KIND_BY_GIVEN_NAME),
        *map(str.upper, _KIND_BY_GIVEN_NAME),
    ]
)
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)?"
_FULL_NAME_RE = regex.compile(
    rf"(?<![\w.-])(?:(?:(?P<title>{'|'.join(_KIND_BY_TITLE)})\.? )+|(?=(?:{_NAME_PREFIXES}) ))"
    rf"(?P<first>{_NAME_WORD})(?: (?:\p{{Lu}}\. |(?P<middle>{_NAME_PREFIXES}) )?(?P<last>{_NAME_WORD}))?"
)
_CHINESE_TITLES = "先生|女士|小姐"
_CHINESE_NAME_RE = regex.compile(
    rf"[{SCRIPT_PROFILES['CJK'].consonants}]\p{{Han}}{{0,2}}?(?=({_CHINESE_TITLES}))"
)
_CAPITALISED_WORD_RE = regex.compile(rf"(?<!\w){_NAME_WORD}")
# Gendered suffixes of Russian and Greek surnames are preserved; only the stem is treated as the entity.
_SURNAME_STEM_RE = regex.compile(
    r"(?i).{3,}?(?=(?:ов|ев|ин)а?$|ск(?:ий|ая)$|(?:ος|ου|ης|η|ας|α)$)|.+"
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX_GROUP = r"(?::[0-9a-fA-F]{1,4})"
_SECRET_NAMES = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)"
_SECRET_PREFIXES = r"AKIA|gh[oprsu]_|sk[-_](?:live_|test_)?|xox[abp]-"
_STRUCTURED_PII_RE = regex.compile(
    rf"""(?<![\w.%+-])(?P<email>[\w.%+-]++@(?:[\w-]++\.)+\p{{L}}{{2,}})
      | {_SECRET_NAMES}["']?\ ?[:=]\ ?["']?(?P<secret>[\w+/-]{{8,}}+)(?!@)
      | (?<![A-Za-z\d])(?:
          (?:{_SECRET_PREFIXES})(?P<secret>[A-Za-z0-9_-]{{16,}})
        | (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:\ ?[A-Z0-9]{{4}}){{3,7}}(?:\ ?[0-9]{{1,3}})?)
        | (?P<card>\d{{13,19}}|\d{{4}}(?:[\ -]\d{{4}}){{3}}|\d{{4}}[\ -]\d{{6}}[\ -]\d{{5}})
        | (?P<ssn>\d{{3}}-\d{{2}}-\d{{4}})
        | (?<!\d\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.\d)
        | (?P<ipv6>[0-9a-fA-F]{{4}}(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}}))
        | (?:\+1[\ .-]?)?(?P<phone>(?:\(\d{{3}}\)\ ?|\d{{3}}[\ .-])\d{{3}}[\ .-]\d{{4}})
        | \+(?:[17]|\d{{2,3}}?(?=[\ .(-])|\d\d)[\ .-]?(?P<phone>\(?\d(?:\)?[\ .-]?\d){{6,11}})
      )(?![A-Za-z\d])""",
    regex.VERBOSE,
)

# Cheap prefilters with no false negatives: texts that don't match can skip the full search.
STRUCTURED_PREFILTER = (
    rf"\p{{Nd}}|@|[a-fA-F]:[:a-fA-F]|{_SECRET_NAMES}|{_SECRET_PREFIXES}"
)
NAME_PREFILTER = rf"(?:{_NAME_PREFIXES})\.? \p{{Lu}}|{_CHINESE_TITLES}"

_NAME_LIST_ATTEMPTS = 2
_SAME_LENGTH_ATTEMPTS = 6


def _normalize_value(kind: str, raw_value: str) -> str:
    if kind == "secret":
        return raw_value
    if kind in ("phone", "card", "ssn", "iban"):
        return "".join(
            str(unicodedata.decimal(character, character))
            for character in filter(str.isalnum, raw_value)
        )
    return raw_value.lower()


def find_structured_mentions(line: str, offset: int) -> Iterator[Mention]:
    """Yield structured PII in a line that starts at ``offset``. Spans exclude phone country codes and key prefixes."""
    for match in _STRUCTURED_PII_RE.finditer(line):
        kind = next(name for name, captured in match.groupdict().items() if captured)
        yield Mention(
            offset + match.start(kind),
            offset + match.end(kind),
            kind,
            _normalize_value(kind, match[kind]),
        )


def find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield every mention of a name, detected by a title or by a known given name followed by another name."""
    kinds = {}
    for title, first, middle, last in (
        match.groups() for match in _FULL_NAME_RE.finditer(text)
    ):
        if last:
            kinds[last.lower()] = "family_name"
            for given in filter(None, (first, middle)):
                kinds.setdefault(
                    given.lower(),
                    _KIND_BY_GIVEN_NAME.get(
                        given.lower(), _KIND_BY_TITLE.get(title, "family_name")
                    ),
                )
        elif title:
            kinds.setdefault(first.lower(), "family_name")
    for match in _CAPITALISED_WORD_RE.finditer(text) if kinds else ():
        if kind := kinds.get(match[0].lower()):
            name = (
                _SURNAME_STEM_RE.match(match[0])[0]
                if kind == "family_name"
                else match[0]
            )
            yield Mention(match.start(), match.start() + len(name), kind, name.lower())
    chinese_matches = list(_CHINESE_NAME_RE.finditer(text))
    chinese_kinds = {match[0]: _KIND_BY_TITLE[match[1]] for match in chinese_matches}
    full_names = [name for name in chinese_kinds if len(name) > 1]
    for match in chain(
        chinese_matches,
        regex.finditer(r"\L<names>", text, names=full_names) if full_names else (),
    ):
        yield Mention(*match.span(), chinese_kinds[match[0]], match[0])


def remove_overlaps(mentions: list[Mention]) -> list[Mention]:
    """Return non-overlapping mentions in text order, preferring the earliest start and then the longest span."""
    selected = []
    for mention in sorted(mentions, key=lambda m: (m.start, -m.stop)):
        if not selected or mention.start >= selected[-1].stop:
            selected.append(mention)
    return selected


def _script_name(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _random_char_like(character: str, rng: Random) -> str:
    """Replace a digit or letter with a random one of the same script and case. Other characters are unchanged."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return rng.choice(alphabet)
    if not character.isalnum():
        return character
    char_class = _script_name(character), unicodedata.category(character)
    candidates = map(chr, range(ord(character) - 32, ord(character) + 32))
    return rng.choice(
        [
            char
            for char in candidates
            if (_script_name(char), unicodedata.category(char)) == char_class
        ]
    )


def _randomize_chars(text: str, rng: Random) -> str:
    return "".join(_random_char_like(character, rng) for character in text)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn sum, which is a multiple of 10 for a valid card number."""
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def _name(kind: str, value: str, attempt: int, rng: Random) -> str:
    script = SCRIPT_PROFILES.get(_script_name(value[0]))
    if script is None:
        return _randomize_chars(value + value[-1] * attempt, rng)
    if attempt < _NAME_LIST_ATTEMPTS and _KIND_BY_GIVEN_NAME.get(value) == kind:
        return rng.choice(getattr(script, kind))
    n_syllables = (2 if script.female_name else 1) + attempt // 3

    def generate_word() -> str:
        stem = "".join(
            rng.choice(script.consonants) + rng.choice(script.vowels)
            for _ in range(n_syllables)
        )
        return stem + script.endings[kind]

    return "-".join(generate_word() for _ in value.split("-"))


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a normalized surrogate that can only be reproduced with ``key``.

    Later attempts produce longer values so that the value space is never exhausted.
    """
    rng = Random(hmac.digest(key, f"{kind}:{attempt}:{value}".encode(), "sha256"))
    if kind.endswith("_name"):
        return _name(kind, value, attempt, rng)
    extra_digits = _randomize_chars("0" * (attempt + 1 - _SAME_LENGTH_ATTEMPTS), rng)
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_randomize_chars(address, rng)}{extra_digits}.{tld}"
    if kind == "ipv4":
        widths = (
            [len(octet) for octet in value.split(".")]
            if not extra_digits
            else rng.choices((1, 2, 3, 3, 3), k=4)
        )
        octets = [
            rng.randint(10 ** (width - 1), min(10**width - 1, 254)) for width in widths
        ]
        return ".".join(map(str, octets)) + extra_digits[_SAME_LENGTH_ATTEMPTS:]
    if kind == "card":
        digits = value[0] + _randomize_chars(value[1:-1], rng) + extra_digits
        return digits + str((luhn_sum(value) - luhn_sum(digits + "0")) % 10)
    if kind == "iban":
        account = _randomize_chars(value[4:], rng) + extra_digits
        remainder = (
            int(
                "".join(
                    str(int(character, 36)) for character in f"{account}{value[:2]}00"
                )
            )
            % 97
        )
        return f"{value[:2]}{98 - remainder:02}{account}"
    if kind in ("phone", "ssn"):
        return str(rng.randint(2, 8)) + _randomize_chars(value[1:], rng) + extra_digits
    if kind == "ipv6" or set(value) <= set(string.hexdigits):
        digits = "0123456789ABCDEF" if value.isupper() else "0123456789abcdef"
        return (
            "".join(
                character if character == ":" else rng.choice(digits)
                for character in value
            )
            + extra_digits
        )
    return _randomize_chars(value, rng) + extra_digits


def format_surrogate(kind: str, original: str, surrogate: str) -> str:
    """Format a normalized surrogate to match the original mention's separators, case and digit script."""
    if kind in ("secret", "ipv4"):
        return surrogate
    if kind.endswith("_name"):
        return surrogate.upper() if original.isupper() else surrogate.title()
    if kind in ("email", "ipv6"):
        return "".join(
            new.upper() if old.isupper() else new
            for new, old in zip(surrogate, chain(original, repeat("")))
        )
    surrogate_chars = iter(surrogate)

    def replace_char(old: str) -> str:
        if old.isdecimal():
            return chr(ord(old) - unicodedata.decimal(old) + int(next(surrogate_chars)))
        return next(surrogate_chars) if old.isalnum() else old

    return "".join(map(replace_char, original)) + "".join(surrogate_chars)
