"""Regex patterns (Java syntax), given names and alphabets for detecting and replacing PII."""

import string
from dataclasses import dataclass


@dataclass(frozen=True)
class PiiKind:
    """Patterns for one kind of PII: a prefix to preserve (`lead`) and the `value` to replace.

    If `formatted` is set, only letters and digits identify the entity; separators are ignored.
    """

    value: str
    lead: str = ""
    formatted: bool = False


_ALNUM = r"\p{LC}0-9"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
_NATIONAL_PHONE = r"(?:\(\d{3}\)\s?|\d{3}[ .-])\d{3}[ .-]\d{4}"

STARTS_WORD = rf"(?<![{_ALNUM}])"
ENDS_WORD = rf"(?![{_ALNUM}])"
NAME_WORD_PATTERN = r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"

# Street types in English, French, German and Spanish.
_STREET = "(?:Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St)"
_RUE = "(?:[Aa]venue|[Bb]oulevard|[Cc]hemin|[Rr]ue)(?: de la| des?| du)?"
_STRASSE = "allee|gasse|straße|strasse"
_CALLE = "(?:[Aa]venida|[Cc]alle|[Pp]aseo)(?: de la| del?)?"
_STREET_NAME = rf"{NAME_WORD_PATTERN}(?: {NAME_WORD_PATTERN}){{0,2}}"
STREET_WORD_PATTERN = rf" {_STREET}$|(?:{_STRASSE}) |{STARTS_WORD}(?:{_RUE}|{_CALLE}) "

# API key prefixes of widely used services.
_KEY_PREFIX = "AIza|AKIA|ASIA|gh[opsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-"

# Order matters: if several kinds match at the same position, the first takes precedence.
PII_KINDS = {
    "email": PiiKind(
        rf"[{_ALNUM}_][{_ALNUM}._%+-]{{0,63}}+@(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}"
    ),
    "secret": PiiKind(
        r"""[^\s"']{3,}?\p{Alnum}"""
        rf"""(?=[^\s"'\p{{Alnum}}]*+(?:[\s"']|$|{_SECRET_NAME} ?[=:]))""",
        lead=rf"""{_SECRET_NAME}["']? ?(?:= ?["']?|: ?["']|: ?(?=[^\s\d]{{0,64}}+\d))""",
    ),
    "access_key": PiiKind(r"[A-Za-z0-9_-]{15,}[A-Za-z0-9]", lead=_KEY_PREFIX),
    "web_token": PiiKind(
        r"[\w-]{8,512}+\.eyJ[\w-]{8,}+\.[\w-]{15,}[A-Za-z0-9]", lead="eyJ"
    ),
    "private_key": PiiKind(
        r"[A-Za-z0-9+/\r\n]{40,}[A-Za-z0-9]",
        lead=r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----\r?\n",
    ),
    "iban": PiiKind(
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?", formatted=True
    ),
    "card": PiiKind(
        r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}", formatted=True
    ),
    "social_security": PiiKind(r"\d{3}-\d{2}-\d{4}", formatted=True),
    "ipv4": PiiKind(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "hex_address": PiiKind(
        rf"{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{7}}|{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}"
        rf"|{_HEX}{{4}}(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}}",
        formatted=True,
    ),
    "phone": PiiKind(
        rf"{_NATIONAL_PHONE}|0\d(?:[ .]\d\d){{4}}|0\d{{2,4}}[ /-]\d{{3,4}} ?\d{{3,4}}"
        r"|(?<=\+\d{1,3}[ .-]?)\(?\d(?:[ .()-]{0,2}\d){6,12}",
        lead=r"(?:\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?)?",
        formatted=True,
    ),
    "street_address": PiiKind(
        rf"\d{{1,5}}+[A-Za-z]?(?: {_STREET_NAME} {_STREET}|,? {_RUE} {_STREET_NAME})"
        rf"|(?:{NAME_WORD_PATTERN}(?<={_STRASSE})|{_CALLE} {_STREET_NAME},?) \d{{1,3}}[a-z]?"
    ),
}

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma
        Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria
        María Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Nicolas
        Pablo Paul Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

# Honorifics that precede a name, and gendered surname suffixes.
TITLE_PATTERN = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\.?|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora) "
GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(?:ova|ov|eva|ev|ska|ski|ова|ов|ева|ев|ина|ин|ская|ский|ος|ου|ης)$"
)

# Self-introduction phrases and surname particles.
_INTRODUCTION = (
    "(?:[Mm]y name is|[Ff]ull name:|[Jj]e m'appelle|[Ii]ch heiße|[Mm]ein Name ist|[Mm]e llamo"
    "|[Mm]i nombre es|[Мм]еня зовут) "
)
_SURNAME_PARTICLE = "(?:da|de|de la|del|di|van|van de[nr]?|von) "

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_INITIALS = r"(?:\p{Lu}\. ){0,2}"
_NAME = f"(?!{TITLE_PATTERN}){NAME_WORD_PATTERN}"
FULL_NAME_PATTERN = (
    rf"(?=\p{{Lu}}){STARTS_WORD}(?:(?:{TITLE_PATTERN}){{1,3}}|(?:{_GIVEN_NAME_PATTERN}) |(?<={_INTRODUCTION}))"
    rf"(?:(?:{_GIVEN_NAME_PATTERN}) ){{0,2}}{_INITIALS}(?:{_NAME} {_INITIALS})?(?:{_SURNAME_PARTICLE})?"
    rf"{_NAME}{ENDS_WORD}"
)

# Cheap prefilter: every PII_KINDS match contains one of these, so most prose skips the full regex.
CUE_CHARACTERS = r"[0-9@=:_-]"
CUE_WORDS = ("AIza", "AKIA", "ASIA", "eyJ")

# Characters are substituted within the same alphabet: digits, or a script's vowels or consonants.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "ъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρςστφχψ",
)

# A private key can be recovered from a fraction of its bits, so don't preserve character classes.
BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"
