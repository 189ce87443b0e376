"""Synthetic annotated texts for training the tagger when no annotated corpus is available.

There are three entity kinds: a person's ``name``, a ``secret`` such as a key or password, and the ``number`` of
an identity document or account. An entity is introduced by context cues and is often repeated without them.
It is surrounded by random filler words and hard negatives: headings, compounds, versions, amounts and checksums.
A third of the texts have names and secrets in lowercase or in a caseless script, and another third are all lowercase.
"""

import re
import string
from random import Random

from spoolwatch.llm.skip_chain import Span

# Common given names and family names.
_GIVEN_NAMES = """Ahmed Alice Carlos Daniel David Elizabeth Emily Fatima James Jennifer John Juan Laura Linda Maria Mary
    Michael Mohammed Patricia Peter Pierre Priya Robert Sarah Sophie Susan Thomas William""".split()
_FAMILY_NAMES = """Davis Dubois Garcia Gonzalez Johnson Jones Lopez Martinez Miller Müller Nguyen Patel Rodriguez
    Schmidt Smith Taylor Williams Wilson""".split()

# Templates with context cues for each entity kind, in English, German, French and Spanish.
_ENTITY_TEMPLATES = {
    "name": (
        "Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Prof. {}|Dear {},|my name is {}|Name: {}|signed by {}|written by {}|Regards, {}|"
        "Sincerely, {}|{} said|{} wrote|{}, born|Herr {}|Frau {}|ich heiße {}|Monsieur {}|Madame {}|je m'appelle {}|"
        "Señor {}|Señora {}|me llamo {}"
    ).split("|"),
    "secret": (
        'token = "{}"|api_key = "{}"|api key: {}|secret: {}|secret_key={}|access key {}|password: {}|password is {}|'
        "Bearer {}|Passwort: {}|mot de passe : {}|contraseña: {}"
    ).split("|"),
    "number": (
        "SSN: {}|social security number {}|passport {}|passport number {}|account number {}|tax id {}|IBAN {}"
    ).split("|"),
}

# Similarly worded templates for values that are not PII.
_NEGATIVE_TEMPLATES = "commit {}|checksum {}|version {}|order number {}|it is {}|made by {}|the {}|in {}|of {}|{} and".split(
    "|"
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# In cased text, a lowercase word in one of these templates is not a name.
_AMBIGUOUS_NAME_TEMPLATES = (
    "Dear {},|signed by {}|written by {}|{} said|{} wrote|{}, born".split("|")
)

# Words that can appear in an entity's position but are not entities.
_COMMON_WORDS = """a about after again all also an and are as asked at be been before but by called came can could did
    for from had has have he her here his i if in is it left me my no not now of on once or our said she sir so that the
    their them then there they this to today told us was we went were what when which who with would wrote yesterday you
    your das den der die er ist mit sie und von zu de des du est et il la le les el en es los que y""".split()
_STATUS_WORDS = "empty expired false incorrect invalid missing none null optional required string too true wrong".split()

# Arabic, Hebrew, Devanagari, Hangul and Han.
_CASELESS_LETTERS = (
    "ابتجحدرسعفكلمنهوي",
    "אבגדהוזחילמנסרשת",
    "कगचजतदनपबमरलवसह",
    "김이박최정민서준지현",
    "王李张刘陈明华伟芳丽",
)


def generate_seed_examples(
    count: int = 3600, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate texts with their ``(kind, start, end)`` entity spans. The output is deterministic."""
    rng, examples = Random(seed), []
    while len(examples) < count:
        example = (_cased_example, _mixed_example, _lower_example)[len(examples) % 3](
            rng
        )
        if _is_consistent(*example):
            examples.append(example)
    return examples


def _is_consistent(text: str, spans: list[Span]) -> bool:
    """Check that no entity word happens to be a common word or to also appear outside the entity spans."""
    entity_words = set()
    other_words = set(_COMMON_WORDS)
    for match in re.finditer(r"\w{2,}", text.lower()):
        (
            entity_words
            if any(start <= match.start() < end for _, start, end in spans)
            else other_words
        ).add(match[0])
    return entity_words.isdisjoint(other_words)


def _cased_example(rng: Random) -> tuple[str, list[Span]]:
    mentions = [*_hard_negatives(rng), *_hard_negatives(rng), *_hard_negatives(rng)]
    for kind in _sample_entity_kinds(rng):
        mentions += _entity_mentions(rng, kind)
    return _build_example(rng, mentions)


def _mixed_example(rng: Random) -> tuple[str, list[Span]]:
    mentions = [*_hard_negatives(rng), *_caseless_hard_negatives(rng)]
    mentions.append((rng.choice(_AMBIGUOUS_NAME_TEMPLATES), _random_word(rng), None))
    for kind in _sample_entity_kinds(rng):
        (template, value, _), *repeat_mentions = _caseless_entity_mentions(rng, kind)
        preserve_case = template in _AMBIGUOUS_NAME_TEMPLATES or rng.random() < 0.25
        mentions.append((template, value if preserve_case else value.lower(), kind))
        mentions += [
            (template, value.lower(), kind) for template, value, _ in repeat_mentions
        ]
    return _build_example(rng, mentions)


def _lower_example(rng: Random) -> tuple[str, list[Span]]:
    mentions = [*_hard_negatives(rng), *_caseless_hard_negatives(rng)]
    for kind in _sample_entity_kinds(rng):
        mentions += _caseless_entity_mentions(rng, kind)
    text, spans = _build_example(rng, mentions)
    return text.lower(), spans


def _sample_entity_kinds(rng: Random) -> list[str]:
    return rng.sample(["name", "name", "secret", "number"], rng.randint(1, 2))


def _build_example(
    rng: Random, mentions: list[tuple[str, str, str | None]]
) -> tuple[str, list[Span]]:
    rng.shuffle(mentions)
    text, spans = "", []
    for template, value, kind in mentions:
        filler = (
            _random_word(rng).title() + " " + _random_rare_word(rng) + " "
            if rng.random() < 0.7
            else ""
        )
        prefix, suffix = template.split("{}")
        # Without capital letters, punctuation is the main cue for where a name ends.
        if (
            kind == "name"
            and prefix
            and not suffix
            and value == value.lower()
            and rng.random() < 0.8
        ):
            suffix = ","
        text += filler + (prefix if filler else prefix[:1].upper() + prefix[1:])
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += f"{value}{suffix} {_random_rare_word(rng)}" + rng.choice([". ", ".\n"])
    return text, spans


def _entity_mentions(rng: Random, kind: str) -> list[tuple[str, str, str]]:
    """Generate the mentions of one entity as ``(template, value, kind)`` tuples."""
    template = rng.choice(_ENTITY_TEMPLATES[kind])
    if kind == "name":
        is_common = rng.random() < 0.35
        parts = [
            rng.choice(names) if is_common else _random_rare_word(rng).title()
            for names in (_GIVEN_NAMES, _FAMILY_NAMES)
        ]
        value = rng.choice([" ".join(parts), "-".join(parts), parts[1], parts[1]])
        template, value = ("{}", " ".join(parts)) if is_common else (template, value)
        variants = [value, parts[1], parts[1], parts[1].upper(), parts[1] + "s"]
    elif kind == "secret":
        value = _random_code(rng)
        if rng.random() < 0.2:
            # AWS keys and GitHub tokens are identifiable by prefix, so they need no context cue.
            keys = "AKIA" + _random_string(
                rng, string.ascii_uppercase + "234567", 16
            ), "ghp_" + _random_code(rng, 36)
            template, value = "{}", rng.choice(keys)
        variants = [value]
    else:
        value = _random_id_number(rng)
        variants = [value]
    return [
        (template, value, kind),
        *(("{}", rng.choice(variants), kind) for _ in range(rng.randint(0, 3))),
    ]


def _caseless_entity_mentions(rng: Random, kind: str) -> list[tuple[str, str, str]]:
    """Generate mentions like :func:`_entity_mentions`, but often use a passphrase or a name in a caseless script."""
    if kind == "secret" and rng.random() < 0.8:
        value = rng.choice(["", "", "-", "_"]).join(
            _random_rare_word(rng) for _ in range(rng.randint(1, 4))
        )
    elif kind == "name" and rng.random() < 0.2:
        value = " ".join(_random_caseless_words(rng, rng.randint(1, 2)))
    else:
        return _entity_mentions(rng, kind)
    return [
        (rng.choice(_ENTITY_TEMPLATES[kind]), value, kind),
        *[("{}", value, kind)] * rng.randint(0, 2),
    ]


def _caseless_hard_negatives(rng: Random) -> list[tuple[str, str, None]]:
    separators = " is ", " is ", " by ", " key ", ": ", ": ", " = ", "=", ". ", ", "
    templates = [
        *_NEGATIVE_TEMPLATES,
        *(_random_rare_word(rng) + separator + "{}" for separator in separators),
        "{},",
    ]
    compound = rng.choice("  ---_/.").join(
        _random_rare_word(rng) for _ in range(rng.randint(1, 3))
    )
    values = compound, rng.choice(
        [
            _random_rare_word(rng),
            " ".join(_random_caseless_words(rng, rng.randint(1, 3))),
        ]
    )
    return [
        (rng.choice(_ENTITY_TEMPLATES["name"]), rng.choice(_COMMON_WORDS), None),
        (
            rng.choice(_ENTITY_TEMPLATES["secret"]),
            rng.choice(rng.choice([_COMMON_WORDS, _STATUS_WORDS])),
            None,
        ),
        *((rng.choice(templates), value, None) for value in values),
    ]


def _hard_negatives(rng: Random) -> list[tuple[str, str, None]]:
    title = (
        rng.choice([" ", " ", "-", ""])
        .join(_random_word(rng) for _ in range(rng.randint(1, 3)))
        .title()
    )
    abbreviation = title[: rng.randint(1, 3)]
    amount = str(rng.randrange(10 ** rng.choice([1, 2, 3, 4, 7, 18])))
    value = rng.choice(
        [
            title,
            title,
            title.upper(),
            abbreviation,
            amount,
            _random_code(rng),
            _random_id_number(rng),
        ]
    )
    templates = [*_NEGATIVE_TEMPLATES, "| {} |", *["{}"] * 10]
    return [
        (rng.choice(templates), value, None) for _ in range(rng.choice([1, 1, 2, 4]))
    ]


def _random_word(rng: Random) -> str:
    return _random_string(rng, _SYLLABLES, rng.choice([1, 2, 2, 3, 3, 4])) + rng.choice(
        ["", "", "n", "r", "s"]
    )


def _random_rare_word(rng: Random) -> str:
    """Generate a word that is unlikely to repeat, so the model cannot learn from its spelling."""
    return _random_string(rng, string.ascii_lowercase, rng.randint(3, 9))


def _random_caseless_words(rng: Random, count: int) -> list[str]:
    letters = rng.choice(_CASELESS_LETTERS)
    return [_random_string(rng, letters, rng.randint(2, 7)) for _ in range(count)]


def _random_code(rng: Random, length: int | None = None) -> str:
    """Generate an alphanumeric string that resembles a key or a checksum."""
    alphabet = (
        rng.choice(["abcdef", string.ascii_letters, string.ascii_uppercase])
        + string.digits
    )
    return _random_string(
        rng, alphabet, (length or rng.choice([8, 12, 20, 32, 40])) - 1
    ) + rng.choice(string.digits)


def _random_id_number(rng: Random) -> str:
    pattern = rng.choice(
        [
            "000-00-0000",
            "000000000",
            "A00000000",
            "AA00000000000000000000",
            "0000 0000 00",
        ]
    )
    return "".join(
        rng.choice({"0": string.digits, "A": string.ascii_uppercase}.get(char, char))
        for char in pattern
    )


def _random_string(rng: Random, alphabet: str | list[str], length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
