"""Generate labelled PII training examples from an unlabelled corpus.

Labels come from validated pattern matches, names that match the corpus's own email addresses, and long keys in
assignments. Synthetic mentions cover the rest: names, secrets, and numbers in other formats. Each entity appears once
with contextual evidence and may be repeated without it, alongside non-PII hard negatives. Synthetic values are built
from random characters and the text's own words.
"""

import random
import re
import string

from feedloom.llm.pii_patterns import Span, passes_luhn, find_pattern_spans
from feedloom.llm.pii_words import (
    CUES,
    GIVEN_NAMES,
    KEY_PREFIXES,
    PERSON_VERBS,
    extract_names_from_email,
)

# Templates for non-PII numbers; '#' is a placeholder for any digit.
NON_PII_NUMBER_FORMATS = (
    "##",
    "####",
    "##,###",
    "#.#",
    "#.#.#",
    "###-####",
    "###-###-####",
    "####-##-##",
    "#" * 16,
)

_WORD_PATTERN = re.compile(r"[^\W\d_]{3,12}")
_KEY_ASSIGNMENT_PATTERN = re.compile(
    rf"""(?i)(?:{"|".join(CUES["secret"])})["']? ?[=:] ?["']?((?=[a-z]*[0-9])\w{{16,}})"""
)
_ALPHANUMERIC = string.ascii_letters + string.digits

# One mention of an entity: (prefix, surface form, suffix, PII kind or None).
Mention = tuple[str, str, str, str | None]


class _SyntheticEntityGenerator:
    """Generates synthetic entities as lists of mentions. Only the first mention has contextual evidence of its kind."""

    def __init__(self, rng: random.Random, words: list[str]):
        self._chance = rng
        self._words = words
        self._pick = rng.choice

    def _digits(self, template: str) -> str:
        return "".join(
            self._pick(string.digits) if char == "#" else char for char in template
        )

    def _word(self) -> str:
        # Insert a random letter to avoid colliding with a word in the text, which would cause conflicting labels.
        word = (
            self._pick(self._words)[:2]
            + self._pick(string.ascii_lowercase)
            + self._pick(self._words)[-4:]
        )
        return word.capitalize()[: self._pick((3, 5, 7, 7))]

    def _code(self, lengths: tuple[int, ...]) -> str:
        alphabet = self._pick((string.hexdigits[:16], _ALPHANUMERIC))
        return "".join(
            self._chance.choices(alphabet, k=self._pick(lengths) - 2)
        ) + self._digits("a#")

    def _cue(self, *cue_classes: str) -> str:
        return f"{self._pick(CUES[self._pick(cue_classes)])} "

    def _mentions(
        self, kind: str | None, prefix: str, forms: list[str], suffix: str = ""
    ) -> list[Mention]:
        repeated_forms = self._chance.choices(forms, k=self._chance.randrange(3))
        return [
            (prefix, forms[0], suffix, kind),
            *(("", form, "", kind) for form in repeated_forms),
        ]

    def person(self) -> list[Mention]:
        """Generate a name that follows a cue, precedes one of `PERSON_VERBS`, or starts with a common given name."""
        evidence = self._pick(("cue", "cue", "verb", "given"))
        use_known_name = evidence == "given" or self._chance.random() < 0.2
        given_name = self._pick(GIVEN_NAMES) if use_known_name else self._word()
        family_name = self._word()
        use_full_name = evidence == "given" or self._chance.random() < 0.6
        forms = (
            [f"{given_name} {family_name}", given_name, family_name]
            if use_full_name
            else [self._pick((given_name, family_name))]
        )
        prefix = self._cue("title", "person") if evidence == "cue" else ""
        return self._mentions(
            "name",
            prefix,
            forms,
            f" {self._pick(PERSON_VERBS)}" if evidence == "verb" else "",
        )

    def mailbox_owner(self) -> list[Mention]:
        """Generate a name whose only evidence is a matching email address elsewhere in the text."""
        given_name = self._word()
        family_name = self._word()
        local_part = self._pick(
            (
                f"{given_name}.{family_name}",
                f"{given_name}_{family_name}",
                given_name[0] + family_name,
                family_name,
            )
        )
        if not local_part.isascii():
            return []
        forms = self._pick(
            ([f"{given_name} {family_name}", family_name], [family_name])
        )
        return [
            *self._mentions("name", "", forms),
            ("", f"{local_part.lower()}@mail.example", "", None),
        ]

    def phone(self) -> list[Mention]:
        """Generate a phone number in international and local formats."""
        area, exchange, line = self._digits("### ### ####").split()
        forms = [
            f"+1 ({area}) {exchange}-{line}",
            f"({area}) {exchange}-{line}",
            f"{area}-{exchange}-{line}",
        ]
        first_form = self._pick([*forms, f"+44{area}{exchange}{line}"])
        local_forms = [f"{exchange}-{line}", f"{area}.{exchange}.{line}"]
        return self._mentions(
            "phone", self._cue("phone"), [first_form, *forms, *local_forms]
        )

    def card(self) -> list[Mention]:
        """Generate a Luhn-valid card number formatted with different separators."""
        payload = self._digits("#" * 15)
        number = next(
            payload + digit for digit in string.digits if passes_luhn(payload + digit)
        )
        groups = [number[i : i + 4] for i in range(0, 16, 4)]
        return self._mentions(
            "card",
            self._cue("card"),
            [number, *(separator.join(groups) for separator in "-./")],
        )

    def secret(self) -> list[Mention]:
        """Generate a key with a well-known prefix, or a key or password that follows or is assigned to a cue."""
        if self._chance.random() < 0.25:
            return self._mentions(
                "secret", "", [self._pick(KEY_PREFIXES) + self._code((16, 24, 36))]
            )
        separator = self._pick((" ", ": ", "=", " = "))
        quote = self._pick(("", "", '"', "'"))
        prefix = self._cue("secret").strip() + separator + quote
        return self._mentions(
            "secret", prefix, [self._code((7, 9, 12, 20, 32, 40, 64))], quote
        )

    def plain_code(self) -> list[Mention]:
        """Generate a non-PII number, identifier or checksum as a negative example."""
        code = self._pick(
            (self._digits(self._pick(NON_PII_NUMBER_FORMATS)),) * 2
            + (self._code((7, 12, 32, 40, 64)),)
        )
        return self._mentions(
            None, self._pick((self._cue("identifier"),) * 3 + ("",)), [code]
        )

    def plain_words(self) -> list[Mention]:
        """Generate capitalised words that are not person names as a negative example."""
        return self._mentions(
            None, "", [self._pick((self._word(), f"{self._word()} {self._word()}"))]
        )

    def entity(self) -> list[Mention]:
        """Generate mentions for an entity of a randomly chosen kind."""
        generators = (
            self.person,
            self.mailbox_owner,
            self.phone,
            self.card,
            self.secret,
            self.plain_code,
            self.plain_words,
        )
        return self._chance.choices(generators, weights=(4, 1.5, 2, 1, 2, 4, 2))[0]()


def find_email_owner_spans(text: str, pattern_spans: list[Span]) -> list[Span]:
    """Find capitalised words matching a name in one of the text's email addresses, unless also used in lower case."""
    names = {
        name
        for kind, start, end in pattern_spans
        if kind == "email"
        for name in extract_names_from_email(text[start:end])
    }
    names -= {word.capitalize() for word in text.split() if word.islower()}
    return [
        ("name", *word.span())
        for word in re.finditer(r"(?<!\S)\w+\b(?!\S*@)", text)
        if word[0] in names
    ]


def with_mentions(text: str, entities: int = 6) -> tuple[str, list[Span]]:
    """Insert synthetic entity mentions between words and return the augmented text with all its PII spans.

    The output is deterministic because the RNG is seeded with the text.
    """
    rng, tokens = random.Random(text), text.split(" ")
    generator = _SyntheticEntityGenerator(
        rng, _WORD_PATTERN.findall(text) or ["sample", "words"]
    )
    insert_positions = [i for i in range(1, len(tokens)) if tokens[i].isalpha()] or [
        len(tokens)
    ]
    # Insert some mentions at the start, or the CRF would learn that the first word is never PII.
    insert_positions += [0] * (len(insert_positions) // 20)
    insertions = [
        (rng.choice(insert_positions), *mention)
        for _ in range(entities)
        for mention in generator.entity()
    ]
    augmented, spans, cursor = "", [], 0
    for pos, prefix, form, suffix, kind in sorted(
        insertions, key=lambda insertion: insertion[0]
    ):
        augmented += "".join(f"{token} " for token in tokens[cursor:pos]) + prefix
        if kind:
            spans.append((kind, len(augmented), len(augmented) + len(form)))
        augmented, cursor = (
            f"{augmented}{form}{suffix}{rng.choice(('', '', ',', '.'))} ",
            pos,
        )
    augmented += " ".join(tokens[cursor:])
    pattern_spans = find_pattern_spans(augmented)
    spans += [
        ("secret", *match.span(1))
        for match in _KEY_ASSIGNMENT_PATTERN.finditer(augmented)
    ]
    return augmented, [
        *sorted({*spans, *find_email_owner_spans(augmented, pattern_spans)}),
        *pattern_spans,
    ]
