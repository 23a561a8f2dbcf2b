"""Word lists for PII detection. Common words are never treated as names; weights for the other lists are learned."""

import re

# Honorifics, including the trailing period where one is conventional.
TITLES = "Mr. Mrs. Ms. Dr. Prof. Rev. Miss Professor Judge Officer Nurse Senator Herr Frau Mme Monsieur Sra. Señor"

# Context words that precede a mention, keyed by cue class.
CUES = {
    "title": TITLES.split(),
    "person": (
        "Dear, Hi, Hello, thanks, thank you, regards, sincerely, cheers, contact, ask, tell, met, named, name is, "
        "name:, author:, attn:, cc:, I am, signed by, written by, posted by, reviewed by, talk to, spoke with, "
        "according to, colleague, friend, neighbour, patient, tenant, wife, husband, son, daughter, brother, sister"
    ).split(", "),
    "phone": "phone, Tel., telephone:, call, mobile:, fax, call me at".split(", "),
    "card": "card, Visa, Mastercard, card number".split(", "),
    "secret": (
        "token, token is, key, key is, apikey, secret, password, password is, passwd, pwd, credential, Bearer"
    ).split(", "),
    "identifier": "order invoice ticket page version ISBN serial id commit checksum digest hash etag build".split(),
}

# Verbs that tend to follow a person's name.
PERSON_VERBS = "said says wrote writes asked replied told explained agreed lives thinks signed phoned".split()

# Common given names from the corpus languages and others.
GIVEN_NAMES = """
    Adam Ahmed Alice Amy Ana Andrea Andrew Anna Anne Antonio Barbara Brian Carlos Carmen Catherine Charles Chris
    Claire Daniel David Elena Elizabeth Emily Emma Eric Fatima Francisco George Hannah Hans Helen Isabel Ivan Jack
    James Jane Jean Jennifer Jessica John Jorge Jose Joseph Juan Julia Karen Kevin Klaus Laura Linda Lisa Lucas Luis
    Manuel Maria Marie Mary Matthew Michael Michelle Miguel Mohammed Nancy Nicolas Olga Olivia Omar Patricia Paul
    Pedro Peter Pierre Priya Rachel Raj Richard Robert Sandra Sarah Sofia Sophie Stefan Steven Susan Thomas Wei William
""".split()

# Frequently capitalised words that could be mistaken for names: roles, pronouns and other function words, and dates.
COMMON_WORDS = """
    Admin All Billing Client Colleagues Customer Customers Editor Everyone Friends Guest Help Info Madam Mail Manager
    Member Office Press Reader Sales Security Service Sir Staff Student Support Team User World
    After An And At But For From He If In It My No Nobody On Our Please She Someone That The Their Then They This To
    Today Us We When Who Yesterday You Your
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday
    January February March April May June July August September October November December
""".split()

# Prefixes of API keys and tokens issued by well-known services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "github_pat_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_",
    "xox",
)

_CUE_CLASSES = {
    " ".join(cue.lower().strip(".:").split()[-2:]): cue_class
    for cue_class, cues in CUES.items()
    for cue in cues
}
_WORD_CLASSES = {
    **{cue.split()[0].capitalize(): "common" for cue in _CUE_CLASSES},
    **dict.fromkeys(COMMON_WORDS, "common"),
    **dict.fromkeys(GIVEN_NAMES, "given"),
}
_LOCAL_PART_NAME_PATTERN = re.compile(r"[A-Za-z]{3,}")


def classify_cue(prev2_word: str, prev_word: str) -> str | None:
    """Return the class of the cue that ends two lower-case words. For keys like `db.api_key`, use the last segment."""
    last_segment = (
        prev_word if prev_word.isalpha() else re.split("[-._?&]", prev_word)[-1]
    )
    return _CUE_CLASSES.get(last_segment) or _CUE_CLASSES.get(
        f"{prev2_word} {prev_word}"
    )


def classify_word(word: str) -> str | None:
    """Classify a capitalised word as `given` (a given name) or `common` (not a name), or return None if unknown."""
    return _WORD_CLASSES.get(word)


def extract_names_from_email(address: str) -> list[str]:
    """Return candidate names from the local part of an email address, including variants without a leading initial."""
    parts = _LOCAL_PART_NAME_PATTERN.findall(address.partition("@")[0])
    names = {part.capitalize() for part in parts} | {
        part[1:].capitalize() for part in parts if len(part) > 4
    }
    return sorted(name for name in names if classify_word(name) != "common")
