"""Synthetic training examples for the secret tagger.

Real secrets cannot be shared as training data, so random credentials in common formats are injected into
ordinary text, along with harmless look-alikes as hard negatives. All credentials are generated at runtime.
"""

import random
import string
import uuid
from collections.abc import Sequence
from typing import NamedTuple

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits

# Config keys with secret and non-secret values.
SECRET_NAMES = [
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apikey",
    "credentials",
]
SECRET_NAMES += [
    "access_key",
    "secret_key",
    "client_secret",
    "auth_token",
    "db_password",
    "auth",
]
NON_SECRET_NAMES = [
    "host",
    "name",
    "user",
    "port",
    "version",
    "id",
    "request_id",
    "commit",
    "checksum",
    "url",
    "email",
]
# Templates for key-value assignments.
ASSIGNMENTS = [
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
]
# Templates for sentences and commands that leak a password or key.
PASSWORD_PHRASES = [
    "the password is {value}",
    "postgres://admin:{value}@db.example.com/app",
    "--password {value}",
]
KEY_PHRASES = [
    "Authorization: Bearer {value}",
    "my key is {value}",
    "use token {value}",
    "--api-key {value}",
]
# Hard negatives: phrases with the same keywords but no secret.
HARMLESS_PHRASES = [
    "the password is required",
    "reset your password today",
    "the key is lost",
    "a token of thanks",
    "keep the secret safe",
    "password = None",
    "token: null",
    "api_key = os.environ.get(name)",
    "https://www.example.com:8080/app",
]
# Prefixes of well-known access token formats.
TOKEN_PREFIXES = [
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "hf_",
    "npm_",
    "AIza",
]
# Fallback used when no background text is provided.
FILLER = "Some plain words, in a sentence of no importance. Another one follows it\nand ends here."


class Example(NamedTuple):
    """A text and its secret spans, as end-exclusive code point offsets."""

    text: str
    secrets: list[tuple[int, int]]


def generate_synthetic_examples(
    backgrounds: Sequence[str], count: int, seed: int
) -> list[Example]:
    """Generate ``count`` examples by injecting snippets into ``backgrounds`` in turn. Every fifth is a config file."""
    generator = _ExampleGenerator(seed)
    backgrounds = backgrounds or [FILLER]
    return [
        (
            generator.prose(backgrounds[n % len(backgrounds)])
            if n % 5
            else generator.settings_file()
        )
        for n in range(count)
    ]


class _ExampleGenerator(random.Random):
    def prose(self, background: str) -> Example:
        words = background.split(" ")
        split_index = self.randint(0, len(words))
        before, after = (
            Example(" ".join(part), [])
            for part in (words[:split_index], words[split_index:])
        )
        make_snippet = self.choice(
            [
                self._leak,
                self._leak,
                self._secret_setting,
                self._decoy,
                self._decoy,
                self._setting,
            ]
        )
        return _concat_examples(
            [part for part in (before, make_snippet(), after) if part.text],
            self.choice("  \n"),
        )

    def settings_file(self) -> Example:
        lines = [
            self.choice([self._setting, self._setting, self._secret_setting])()
            for _ in range(self.randint(1, 6))
        ]
        return _concat_examples(lines, "\n")

    def _secret_setting(self) -> Example:
        name = self.choice([str.lower, str.upper])(self.choice(SECRET_NAMES))
        value = self.choice([self._password, self._key, self._key, self._branded_key])()
        return _fill_template(self.choice(ASSIGNMENTS).replace("{name}", name), value)

    def _setting(self) -> Example:
        value = self.choice(
            [
                self._word,
                self._look_alike,
                lambda: self._text(HEX, self.choice([7, 32, 40])),
            ]
        )()
        return Example(
            self.choice(ASSIGNMENTS).format(
                name=self.choice(NON_SECRET_NAMES), value=value
            ),
            [],
        )

    def _leak(self) -> Example:
        match self.randrange(7):
            case 0 | 1:
                return _fill_template(self.choice(PASSWORD_PHRASES), self._password())
            case 2 | 3:
                return _fill_template(
                    self.choice(KEY_PHRASES),
                    self.choice([self._key, self._branded_key])(),
                )
            case 4 | 5:
                return _fill_template("{value}", self._branded_key())
        return _fill_template(
            *self._armored(self.choice(["", "RSA ", "OPENSSH "]) + "PRIVATE KEY")
        )

    def _decoy(self) -> Example:
        template, body = self._armored(self.choice(["CERTIFICATE", "PUBLIC KEY"]))
        digest = f"{self.choice(['commit', 'sha256', 'md5'])} {self._text(HEX, self.choice([32, 40, 64]))}"
        options = [
            self._look_alike(),
            self.choice(HARMLESS_PHRASES),
            digest,
            template.format(value=body),
        ]
        return Example(self.choices(options, [5, 4, 1, 1])[0], [])

    def _armored(self, label: str) -> tuple[str, str]:
        lines = [
            self._text(BASE62 + "+/", 62).center(64, "M")
            for _ in range(self.randint(1, 4))
        ]
        return f"-----BEGIN {label}-----\n{{value}}\n-----END {label}-----", "\n".join(
            lines
        )

    def _password(self) -> str:
        word = self.choice([str.lower, str.title])(self._word())
        suffix = self.choice(
            ["", "", self.choice("!#$%&*_-") + self._text(BASE62, self.randint(2, 6))]
        )
        return (
            self.choice(
                [
                    word + str(self.randrange(10_000)),
                    self._text(BASE62, self.randint(8, 16)),
                ]
            )
            + suffix
        )

    def _key(self) -> str:
        alphabet = self.choice([HEX, BASE62, BASE62 + "+/", BASE62 + "-_"])
        return (
            self._text(HEX, 1)
            + self._text(alphabet, self.choice([18, 22, 30, 38, 62]))
            + self._text(HEX, 1)
        )

    def _branded_key(self) -> str:
        vendor_token = self.choice(TOKEN_PREFIXES) + self._text(
            BASE62, self.randint(20, 40)
        )
        jwt = ".".join(
            prefix + self._text(BASE62, self.randint(20, 60))
            for prefix in ("eyJ", "eyJ", "")
        )
        aws_access_key = "AKIA" + self._text(string.ascii_uppercase + string.digits, 16)
        return self.choices([vendor_token, jwt, aws_access_key], [4, 1, 1])[0]

    def _look_alike(self) -> str:
        numbers = [
            str(self.randrange(10 ** self.randint(1, 4)))
            for _ in range(self.randint(1, 4))
        ]
        options = [
            str(uuid.UUID(int=self.getrandbits(128))),
            self.choice(".-: ").join(numbers),
            f"{self._word()}{self.choice(['', '.'])}{numbers[0]}@{self._word()}{self.randrange(10)}.example.com",
            f"https://{self._word()}.example.org/{self._word()}/{numbers[0]}?page={numbers[-1]}",
            "".join(self._word().title() for _ in range(self.randint(2, 4))),
            self.choice([str.lower, str.title, str.upper])(
                self._text(string.ascii_lowercase, self.randint(12, 40))
            ),
            self._word() + numbers[0],
        ]
        return self.choice(options)

    def _word(self) -> str:
        return self._text(string.ascii_lowercase, self.randint(4, 9))

    def _text(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))


def _fill_template(template: str, secret: str) -> Example:
    before, after = template.split("{value}")
    return Example(before + secret + after, [(len(before), len(before) + len(secret))])


def _concat_examples(parts: Sequence[Example], separator: str) -> Example:
    text, secrets = "", []
    for part in parts:
        text += separator if text else ""
        secrets += [(len(text) + start, len(text) + end) for start, end in part.secrets]
        text += part.text
    return Example(text, secrets)
