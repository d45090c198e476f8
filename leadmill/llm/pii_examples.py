"""Generate labelled training sentences for the built-in tagger from templates. All values are synthetic.

In a template, ``#`` is a digit, ``%`` a hexadecimal digit, ``^`` an uppercase letter and ``~`` any letter or digit.
``{word}``, ``{Word}``, ``{given}``, ``{tld}``, ``{street}``, ``{thing}`` and ``{octet}`` are resampled on each use.
``{echo}`` and ``{Echo}`` expand to one word repeated several times.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from leadmill.llm.pii_patterns import extract_digits, passes_luhn
from leadmill.llm.pii_segments import GIVEN_NAMES, NAME_PREFIXES
from leadmill.llm.semi_markov import Span

_LONG_NUMBER_FORMATS = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
    "#" * 15,
)
_DATE_FORMATS = (
    "##/##/19##",
    "19##-##-##",
    "##.##.19##",
    "## May 19##",
    "March ##, 19##",
)
_KEY_FORMATS = ("%" * 32, "%" * 40, "%" * 64, "~" * 24, "~" * 40)
_PASSWORD_FORMATS = (
    "{Word}{Word}{Word}",
    "{word}{Word}{Word}",
    "{word}{word}",
    "{Word}{word}##",
    "{word}_{word}",
)
_NAME_FORMATS = (
    "{Word} {Word}",
    "{Word} {Word}",
    "{Word} {Word}",
    "{Word} ^. {Word}",
    "{Word} {Word}-{Word}",
)
_TITLE_FORMATS = (
    "{Word} {thing}",
    "{Word} {Word} {thing}",
    "^^^ {thing}",
    "^^^ {Word} {Word} {thing}",
)

# Each entry is (kind, context prefixes, value templates). A kind of None marks hard negatives that resemble PII.
_FORMATS = (
    (
        "email",
        ("", "", "email: ", "write to ", "contact "),
        (
            "{word}@{word}.{tld}",
            "{word}.{word}@{word}.{tld}",
            "{word}.##@{word}#.{word}.{tld}",
            "{word}_{word}##@{word}-{word}.{tld}",
            "{word} [at] {word} [dot] {tld}",
            "{word}.{word}(at){word}.{tld}",
            "{word} at {word} dot {tld}",
        ),
    ),
    (
        "phone",
        ("", "", "phone: ", "call ", "tel. ", "mobile "),
        (
            "+# (###) ###-####",
            "+## ## #### ####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
        ),
    ),
    (
        "phone",
        ("phone: ", "call ", "tel. ", "fax "),
        ("###-####", "0### #######", "##########"),
    ),
    (
        "ip",
        ("", "", "from ", "host ", "IP "),
        (
            "{octet}.{octet}.{octet}.{octet}",
            "{octet}.{octet}.{octet}.{octet}",
            "2001:db8:%%%%::%%%%:%%%%",
        ),
    ),
    ("card", ("", "", "card ", "paid with "), _LONG_NUMBER_FORMATS),
    ("account", ("", "", "account ", "card "), _LONG_NUMBER_FORMATS),
    (
        "account",
        ("", "IBAN ", "account "),
        ("^^## #### #### #### #### ##", "^^## ^^^^ #### #### #### ##"),
    ),
    ("national_id", ("", "SSN ", "social security number "), ("###-##-####",)),
    (
        "national_id",
        ("passport ", "passport number ", "tax id "),
        ("^########", "#########"),
    ),
    ("birth_date", ("born ", "born on ", "date of birth: ", "DOB "), _DATE_FORMATS),
    (
        "secret",
        (
            'token = "',
            'api_key = "',
            'secret: "',
            "password: ",
            "Bearer ",
            "key=",
            "token ",
        ),
        _KEY_FORMATS,
    ),
    (
        "person",
        ("", "", "by ", "signed ", "Dr. "),
        ("{given} {Word}", "{given} ^. {Word}"),
    ),
    (
        "person",
        (*(f"{prefix} " for prefix in NAME_PREFIXES), "Mr. ", "Mrs. ", "Dr. "),
        ("{Word}", "{Word} {Word}"),
    ),
    ("person", tuple(f"{prefix} " for prefix in NAME_PREFIXES), ("{Word}",)),
    (
        "person",
        ("Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Prof. ", "Mme. ", "Sr. ", "Sra. "),
        ("{Word}",),
    ),
    ("person", ("",), ("{Word} {Word}",)),
    ("person", ("", "{word} "), _NAME_FORMATS),
    (
        "person",
        ("", "by ", "signed ", "from ", "with ", "contact ", "Regards, ", "Author: "),
        _NAME_FORMATS,
    ),
    (
        "secret",
        (
            "password: ",
            "Password: ",
            "passphrase: ",
            'password = "',
            "password=",
            "pwd: ",
        ),
        _PASSWORD_FORMATS,
    ),
    (
        "address",
        ("", "at ", "lives at ", "address: "),
        (
            "## {Word} {street}",
            "### {Word} {street}",
            "#### {Word} {Word} {street}",
            "## {Word} {street}, {Word} #####",
        ),
    ),
    (
        None,
        ("", "version ", "Version ", "section ", "v", "^^ ^^-^^ "),
        ("#", "#.#", "#.##", "#.#.#", "##.#.####"),
    ),
    (
        None,
        ("", "in ", "about ", "page ", "$", "Copyright "),
        ("#", "##", "###", "19##", "#####", "#,###", "###.##"),
    ),
    (
        None,
        ("", "the ", "top "),
        (
            "## {word}",
            "## {Word} {Word}",
            "### {Word} {word}",
            "20## {Word}",
            "20##-20##",
        ),
    ),
    (
        None,
        ("", "on ", "published ", "updated ", "at "),
        (*_DATE_FORMATS, "##:##", "##:##:##"),
    ),
    (
        None,
        ("order ", "invoice ", "ISBN ", "tracking number ", "serial "),
        ("#" * 10, "#" * 16, "978-#-####-####-#"),
    ),
    (None, ("commit ", "sha256 ", "checksum: ", ""), _KEY_FORMATS[:3]),
    (
        None,
        ("", "follow ", "see "),
        (
            "@{word}",
            "{word}#",
            "{word}.{tld}/##",
            "# # ## # ###",
            "#######",
            "9##.3##.#.#",
        ),
    ),
    (None, ("Dear ", "the "), ("Sir", "Customer", "Reader", "{word} dot {word}")),
    (None, ("", "the ", "The ", "under the ", "by the ", "in "), _TITLE_FORMATS),
    (None, ("the ", "in ", "a "), ("{Word}", "{Word} {Word}", "{Word}{Word}")),
    (
        None,
        ("", "{word}: ", "{Word}: ", '{word} = "', "{word} "),
        ("{word}", "{Word}", "{word}_{word}", "The {Word}"),
    ),
    (None, ("",), ("{echo}", "{Echo}", "{Echo} {echo}", "{Echo} {Echo}")),
)

_CHARACTERS = {"#": string.digits, "%": "0123456789abcdef", "^": string.ascii_uppercase}
_CHARACTERS["~"] = string.ascii_letters + string.digits
_CHOICES = {
    "{given}": GIVEN_NAMES,
    "{tld}": ("com", "org", "net", "edu", "de", "fr", "es"),
    "{street}": ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard", "Ave"),
    "{thing}": (
        "License",
        "Policy",
        "University",
        "Company",
        "Foundation",
        "Report",
        "Service",
        "City",
        "Act",
    ),
    "{octet}": tuple(map(str, range(256))),
}
_COMMON_WORDS = "the of and to a in is for on at with by that was der die und zu le la de et en el que los".split()
_PLACEHOLDER = re.compile(r"\{\w+\}|[#%^~]")
_ENDINGS = ("", "", "", "", "", ".", ".", ",", ",", ";", "?", ")", "!!", "***")


class _SentenceGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def word(self) -> str:
        choice = self.random.choice
        return "".join(
            choice("bcdfghklmnprstvw") + choice("aeiou")
            for _ in range(self.random.randint(1, 4))
        )

    def fill(self, template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            if options := _CHARACTERS.get(match[0]) or _CHOICES.get(match[0]):
                return self.random.choice(options)
            word = self.word().title() if match[0].istitle() else self.word()
            return (
                " ".join([word] * self.random.randint(2, 5))
                if match[0].lower() == "{echo}"
                else word
            )

        return _PLACEHOLDER.sub(expand_placeholder, template)

    def prose(self, is_sentence_start: bool) -> str:
        text = ""
        for _ in range(self.random.randint(0, 5)):
            word = (
                self.random.choice(_COMMON_WORDS)
                if self.random.random() < 0.4
                else self.word()
            )
            punctuation = (
                self.random.choice(_ENDINGS) if self.random.random() < 0.4 else ""
            )
            text += f"{word.title() if is_sentence_start else word}{punctuation} "
            is_sentence_start = punctuation == "."
        return text

    def value(self, kind: str | None, formats: tuple[str, ...]) -> str:
        """Generate a value. Long numbers pass the Luhn check for cards and fail it for account numbers."""
        value = self.fill(self.random.choice(formats))
        while formats is _LONG_NUMBER_FORMATS and passes_luhn(
            extract_digits(value)
        ) != (kind == "card"):
            value = value[:-1] + self.random.choice(string.digits)
        return value

    def sentence(self) -> tuple[str, list[Span]]:
        text, spans = self.prose(True), []
        for _ in range(self.random.choice((1, 1, 2))):
            kind, prefixes, formats = self.random.choice(_FORMATS)
            text += self.fill(self.random.choice(prefixes))
            value = self.value(kind, formats)
            closing_quote = '"' * text.endswith('"')
            if kind:
                spans.append((len(text), len(text) + len(value), kind))
            punctuation = self.random.choice(_ENDINGS)
            text += (
                f"{value}{closing_quote}{punctuation} {self.prose(punctuation == '.')}"
            )
        use_uppercase = self.random.random() < 0.05 and all(
            kind not in ("person", "address") for _, _, kind in spans
        )
        return (text.upper() if use_uppercase else text).rstrip(), spans


def generate_examples(count: int, seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Generate synthetic sentences and their PII spans. Each has one or two PII or hard-negative values."""
    generator = _SentenceGenerator(seed)
    return (generator.sentence() for _ in range(count))
