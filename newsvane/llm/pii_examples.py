"""Generate labelled training examples by inserting synthetic PII into unlabelled corpus text.

All names, numbers and credentials are randomly generated, not taken from real people.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from random import Random

from newsvane.llm.pii_patterns import Span, find_validated_spans

# Templates with context cues for PII. Each placeholder names the PII kind.
_POSITIVE_TEMPLATES = """\
Mr. {name} | Mrs. {name} | Ms. {name} | Dr. {name} | Prof. {name} | Mr {name} | Dr {name}
Dear {name}, | my name is {name} | My name is {name}. | Name: {name} | Author: {name}
written by {name} | Signed, {name} | Regards, {name} | Patient: {name} | please contact {name}
Herr {name} | Frau {name} | Monsieur {name} | Madame {name} | Señor {name} | Señora {name}
lives at {address} | Address: {address} | ship it to {address}. | at {address}, | {address}
call {phone} | Phone: {phone} | Tel. {phone} | Fax: {phone} | my number is {phone}. | mobile {phone}
write to {email} | Email: {email} | {email}
SSN: {id} | SSN {id} | social security number is {id}. | passport number {id} | IBAN: {id}
account number {id} | tax ID {id}, | Passport: {id}
password: {secret} | password is {secret} | password = "{secret}" | token = "{secret}"
token: {secret} | api_key = "{secret}" | secret = '{secret}' | API key: {secret}
Bearer {secret}"""
# Hard negatives: similar-looking templates that contain no PII.
_NEGATIVE_TEMPLATES = """\
In {title}, | the {title} | from {title} to {title}. | {title} is a town. | order {number}
in {year}, | on {date} | Version {version}. | costs {amount} | commit {hash} | {number} | {version}
{year} and {year} | dear {word} | name is {word} | password is {word} | token {word} | call {word}
contact {word} | the street | at {word} | {title} {version}, | {word} = {word} | {shout}
{stutter} | {stutter} {stutter} | at at at | {title}'s {word} | {title}, | {title}."""
_STREET_SUFFIXES = "Street St. Road Rd. Avenue Ave. Lane Drive Boulevard Square".split()
# In these formats, # stands for a digit and ? for an uppercase letter.
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0###/######",
)
_ID_FORMATS = (
    "###-##-####",
    "?########",
    "??#######",
    "??####################",
    "#########",
)
_PLAIN_PROSE = (
    "The river rose during the night. By morning the lower fields were under water, and nobody "
    "could say when it would fall. It had happened before. The farmers moved what they could to "
    "higher ground and waited. It was a long week, but the weather turned at last."
)
_CREDENTIAL = re.compile(
    r"""(?i)(?:token|secret|password|api_key) ?[=:] ?["']([^\s"']{8,})"""
)

Example = tuple[str, list[Span]]


class _ExampleGenerator:
    def __init__(self, seed: int) -> None:
        self._random = Random(seed)

    def _draw(self, alphabet: str, min_len: int, max_len: int) -> str:
        return "".join(
            self._random.choices(alphabet, k=self._random.randint(min_len, max_len))
        )

    def _formatted(self, *formats: str) -> str:
        alphabets = {"#": string.digits, "?": string.ascii_uppercase}
        return "".join(
            self._draw(alphabets.get(c, c), 1, 1) for c in self._random.choice(formats)
        )

    def _word(self) -> str:
        syllables = range(self._random.randint(2, 4))
        draw = self._draw
        return "".join(
            draw("bdgklmnrstv", 1, 2) + draw("aeiou", 0, 1) for _ in syllables
        )

    def _title(self, max_words: int = 3) -> str:
        return " ".join(
            self._word().title() for _ in range(self._random.randint(1, max_words))
        )

    def _refrain(self) -> str:
        words = self._title(self._random.choice([1, 5])).split()
        return " ".join(word + self._draw(".,", 0, 1) for word in words)

    def _secret(self) -> str:
        alphabet = self._random.choice(
            ["0123456789abcdef", string.ascii_letters + string.digits]
        )
        return self._draw(alphabet, 7, self._random.choice([12, 48])) + self._formatted(
            "#"
        )

    def _value(self, kind: str) -> str:
        word = self._word
        formatted = self._formatted
        choice = self._random.choice
        generators = {
            "name": lambda: self._title(2),
            "address": lambda: f"{formatted('#', '##', '###')} {self._title(1)} {choice(_STREET_SUFFIXES)}",
            "phone": lambda: formatted(*_PHONE_FORMATS),
            "email": lambda: f"{word()} {choice(['[at]', '(at)'])} {word()} [dot] example",
            "id": lambda: formatted(*_ID_FORMATS),
            "secret": self._secret,
            "title": self._title,
            "word": word,
            "number": lambda: self._draw(string.digits, 1, 20),
            "year": lambda: formatted("19##", "20##", "19##-20##"),
            "date": lambda: formatted("20##-0#-1#", "1#.0#.20##", "0#/1#/19##"),
            "version": lambda: formatted("#", "#.#", "#.##.#", "###.##.###.##"),
            "amount": lambda: formatted("$##.##", "#,###", "##%"),
            "hash": lambda: self._draw("0123456789abcdef", 7, 40),
            "stutter": lambda: " ".join(
                [self._refrain()] * self._random.randint(2, 20)
            ),
            "shout": lambda: self._title(6)
            .upper()
            .replace(" ", choice([" ", "! ", " | "])),
        }
        return generators[kind]()

    def _phrase(self, templates: str, labelled: bool) -> list[tuple[str, str | None]]:
        """Render a random template as ``(text, kind)`` segments; kind is None for non-PII text."""
        parts = re.split(
            r"\{(\w+)\}", self._random.choice(re.split(r" \| |\n", templates))
        )
        return [
            (self._value(part), part if labelled else None) if i % 2 else (part, None)
            for i, part in enumerate(parts)
        ]

    def example(self, excerpt: str) -> Example:
        """Insert PII phrases, hard negatives and repeat name mentions that have no context cue.

        Hard negatives and other capitalised words are repeated too, so the model does not learn
        that repetition or capitalisation alone indicates a name.
        """
        phrases = [self._phrase(_POSITIVE_TEMPLATES, True) for _ in range(3)]
        names = [text for phrase in phrases for text, kind in phrase if kind == "name"]
        for name in names * self._random.randint(0, 3):
            mention = self._random.choice([name, *name.split()])
            suffix = self._random.choice(["", "", ",", ".", "'s"])
            phrases.append([(mention, "name"), (suffix, None)])
        phrases += [self._phrase(_NEGATIVE_TEMPLATES, False) for _ in range(3)]
        phrases += phrases[-1:] * self._random.choice([0, 0, 0, 1, 2, 8])
        for _ in range(6):
            phrases += [[(self._title(1), None)]] * self._random.choice([1, 1, 2, 3])

        # Insert phrases only between two plain words to avoid splitting an existing entity.
        chunks = [
            [(chunk, None)]
            for chunk in re.split(r"(?<=[^\d\s=:)])\s+(?=[^\W\d])", excerpt)
        ]
        for phrase in phrases:
            chunks.insert(self._random.randint(0, len(chunks)), phrase)
        text, spans = "", []
        for chunk in chunks:
            for segment, kind in chunk:
                spans += (
                    [Span(kind, len(text), len(text) + len(segment))] if kind else []
                )
                text += segment
            text += " "
        spans += [
            Span("secret", *match.span(1)) for match in _CREDENTIAL.finditer(text)
        ]
        return text, spans + find_validated_spans(text)


def generate_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Generate ``count`` labelled texts. PII already in the excerpts is labelled by regex."""
    return map(
        _ExampleGenerator(seed).example, islice(cycle([_PLAIN_PROSE, *excerpts]), count)
    )
