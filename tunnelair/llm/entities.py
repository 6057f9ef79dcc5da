"""Spark regex patterns for detecting personally identifiable information (PII) and credentials."""

from typing import NamedTuple


class EntityPattern(NamedTuple):
    """A pattern for one format of an entity `kind`. `body` is replaced; the `lead` prefix is kept."""

    kind: str
    lead: str
    body: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_GROUP = f"(?:{_HEXTET}:)"
_MAILBOX = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_SECRET_LABEL = (
    r"(?i:(?:access|auth)?token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)"
)
_BASE64 = r"A-Za-z\d+/="
_NAME_PART = r"\p{Lu}\p{Ll}\p{L}*+"
_PARTICLE = "(?:de la|van der|van den|von der|de|del|des|du|da|di|van|von|bin) "

# Street types that follow the street name, form a compound with it, or precede it.
_STREET_SUFFIX = "(?:Street|Avenue|Road|Lane|Boulevard)"
_STREET_COMPOUND_SUFFIX = "(?:straße|strasse|gasse|allee)"
_STREET_PREFIX = f"(?:[Rr]ue|avenue|boulevard|Calle|Avenida) (?:{_PARTICLE})?"
_STREET_NAME = f"{_NAME_PART}(?:[ -]{_NAME_PART})?"

# If two patterns match at the same position, the one listed first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        rf"(?<!{_MAILBOX}){_MAILBOX}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{1,8}}",
    ),
    EntityPattern(
        "secret",
        rf"""{_SECRET_LABEL}["']? *+[:=] *+["']""",
        r"""(?=\S{0,8}\w)[^\s"']{6,}+""",
    ),
    EntityPattern(
        "secret",
        rf"(?:{_SECRET_LABEL} *+[:=] *+|Bearer )",
        r"(?=[^\s\d]*+\d)[\w+/.-]{7,}\w",
    ),
    EntityPattern("secret", f"{_SECRET_LABEL}=", r"[\w+/.-]{5,}\w"),
    EntityPattern("secret", "(?:AKIA|ASIA)", r"[A-Z\d]{16}"),
    EntityPattern("secret", "(?:gh[opsu]_|sk[-_]|xox[abp]-|AIza)", r"[\w-]{20,}+"),
    EntityPattern("secret", "eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    EntityPattern(
        "secret", "[a-z]{2,12}+://", r"[^\s:/@]{0,64}+:[^\s/@]{1,128}+@[\w.-]{0,252}\w"
    ),
    EntityPattern(
        "secret",
        r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----\s++",
        rf"[{_BASE64}]{{16}}[{_BASE64}\r\n]*",
    ),
    EntityPattern(
        "street", "", rf"\d{{1,5}}[A-Za-z]? (?:{_NAME_PART} ){{1,3}}{_STREET_SUFFIX}"
    ),
    EntityPattern(
        "street",
        "",
        rf"\p{{Lu}}\p{{Ll}}{{2,20}}{_STREET_COMPOUND_SUFFIX} \d{{1,3}}[a-z]?",
    ),
    EntityPattern("street", "", rf"\d{{1,3}},? {_STREET_PREFIX}{_STREET_NAME}"),
    EntityPattern("street", "", rf"{_STREET_PREFIX}{_STREET_NAME},? \d{{1,3}}"),
    EntityPattern(
        "iban",
        "",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){2,6}(?: ?\d{1,3})?",
    ),
    EntityPattern(
        "card",
        r"(?<!\d[.,])",
        r"(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    ),
    EntityPattern("national_id", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        f"{_GROUP}{{2}}(?:{_GROUP}{{5}}|{_GROUP}{{0,4}}:{_GROUP}{{0,4}}){_HEXTET}",
    ),
    EntityPattern(
        "mac", "", r"(?=[\d:-]{0,16}[A-Fa-f])\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}"
    ),
    EntityPattern(
        "phone", r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern(
        "phone",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}",
    ),
    EntityPattern("phone", "", r"(?:0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{4})"),
)

# Common given names by script and gender, used both to detect person names and as replacements.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Carmen Charlotte Chloé Claire Elena Elizabeth Emily Emma Fatima "
        "Hannah Helga Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria "
        "María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan "
        "Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans Henry "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael Miguel "
        "Mohammed Nicolas Oliver Pablo Paul Peter Pierre Richard Robert Stefan Thomas William "
        "Wolfgang"
    ).split(),
    ("Cyrillic", "female"): (
        "Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна"
    ).split(),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей"
    ).split(),
    ("Greek", "female"): "Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics, which indicate that the following words are a name.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()

# Suffixes that indicate the gender of a surname, or of a given name that is not listed above.
GENDERED_ENDINGS = (
    "a o ette ine ov ova ová ev eva ski ska sky skaya son dóttir "
    "а я ов ова ев ева ин ина ский ская α η ος ου ης ας"
).split()

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_SURNAME = rf"(?:{_PARTICLE})?(?:\p{{Lu}}')?{_NAME_PART}(?:-{_NAME_PART})?"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_STRUCTURED = "|".join(pattern.lead + pattern.body for pattern in ENTITY_PATTERNS)
_PERSON = (
    rf"(?={_NAME_PART}\.? (?:{_PARTICLE})?\p{{Lu}})"
    rf"(?:(?:{'|'.join(TITLES)})\.? (?:{_NAME_PART}\.? )?|(?:(?:{_GIVEN_NAME}) ){{1,3}})"
    rf"(?:\p{{Lu}}\. )?{_SURNAME}"
)

STREET_WORD = (
    f"(?i: {_STREET_SUFFIX}$|{_STREET_COMPOUND_SUFFIX} |{_START}{_STREET_PREFIX})"
)
CAPITALISED_WORD = r"\p{Lu}\p{L}++"
PERSON = f"{_START}{_PERSON}{_END}"
STRUCTURED = f"{_START}(?:{_STRUCTURED}){_END}"
STRUCTURED_OR_PERSON = f"{_START}(?:{_STRUCTURED}|{_PERSON}){_END}"
STRUCTURED_OR_WORD = f"{_START}(?:{_STRUCTURED}|{CAPITALISED_WORD}){_END}"
