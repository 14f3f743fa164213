"""Detect person names in Latin, Cyrillic and Greek text, and generate pseudonyms with the same gender and script."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.expressions import let


class ScriptNames(NamedTuple):
    """A script's common names, plus syllables and endings for synthetic names. All lists are space-separated."""

    names: dict[str, str]
    syllables: str
    endings: dict[str, str]


SCRIPTS = {
    "Cyrillic": ScriptNames(
        {
            "female": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана",
            "male": "Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай",
            "surname": "Иванов Смирнов Кузнецов Попов Соколов Волков",
            "female_surname": "Иванова Смирнова Кузнецова Попова Соколова Волкова",
        },
        "ба ве го да же зо ки ла ми но па ре са то фе ша",
        {
            "female": "на лия мила",
            "male": "слав мир дим",
            "surname": "нов рев лин",
            "female_surname": "нова рева лина",
        },
    ),
    "Greek": ScriptNames(
        {
            "female": "Μαρία Ελένη Κατερίνα Σοφία Δήμητρα Ειρήνη",
            "male": "Γιώργος Νίκος Δημήτρης Κώστας Γιάννης Παύλος",
            "surname": "Παπαδόπουλος Βλάχος Μακρής Καραγιάννης",
            "female_surname": "Παπαδοπούλου Βλάχου Μακρή Καραγιάννη",
        },
        "βα γε δο ζα θε κα λι μα νε ξε πα ρο σα τι φι χα",
        {
            "female": "νία λένη ρίνα",
            "male": "λάος τρης",
            "surname": "κάκης ρίδης",
            "female_surname": "κάκη ρίδου",
        },
    ),
    "Latin": ScriptNames(
        {
            "female": "Mary Patricia Jennifer Linda Elizabeth Susan Sarah Jane Alice Emily Emma Olivia Anna Julia "
            "Laura Sophie Marie Claire Camille Ursula Petra Maria María Carmen Lucía",
            "male": "James John Robert Michael William David Richard Joseph Thomas Daniel Peter Paul Bob Oliver "
            "Pierre Jacques Louis Hans Klaus Jürgen Stefan José Juan Carlos Miguel",
            "surname": "Smith Johnson Williams Jones Miller Davis Wilson Müller Schmidt Fischer Dubois Moreau "
            "Lefebvre García López Sánchez",
        },
        "ba be da do fe ga ha jo ka le ma ne ra so ta ve",
        {"female": "lia na rina", "male": "ron mir dor", "surname": "son berg ford"},
    ),
}

# Honorifics, grouped by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra госпожа Госпожа κυρία Κυρία",
    "male": "Mr Herr Monsieur Señor Sr господин Господин κύριος Κύριος",
    "either": "Dr Prof",
}

_TITLES = " ".join(TITLES.values()).split()
_GIVEN_NAMES = {
    gender: [
        name for script in SCRIPTS.values() for name in script.names[gender].split()
    ]
    for gender in ("female", "male")
}
_TITLE = f"(?:{'|'.join(_TITLES)})"
_WORD = (
    rf"(?!{_TITLE}(?!\p{{L}}))(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}++(?:-?\p{{Lu}}\p{{Ll}}++)?"
)
_PERSON = (
    rf"(?<![\p{{L}}\p{{N}}])(?![a-z])(?=\p{{L}}++\.? \p{{Lu}})"
    rf"(?:{_TITLE}\.?(?: {_WORD})?|(?:{'|'.join(_GIVEN_NAMES['female'] + _GIVEN_NAMES['male'])}))(?: \p{{Lu}}\.)? {_WORD}"
    r"(?![\p{L}\p{N}])"
)


def extract_names(text: Column) -> Column:
    """Return distinct (word, trait) structs for the person names that start with a title or a known given name.

    A given name's trait is ``female`` or ``male``, inferred from the name lists, then the title, then its ending.
    Unless it is a known given name, the last word is a ``surname``, or a ``female_surname`` in scripts that mark one.
    """

    def classify_words(words: Column) -> Column:
        title = words[0]
        last_word = F.element_at(words, -1)

        def classify_word(word: Column) -> Column:
            known_gender = F.coalesce(
                *(
                    F.when(word.isin(names), gender)
                    for gender, names in _GIVEN_NAMES.items()
                )
            )
            title_gender = F.coalesce(
                *(
                    F.when(title.isin(TITLES[gender].split()), gender)
                    for gender in _GIVEN_NAMES
                )
            )
            given_name_trait = F.coalesce(
                known_gender,
                title_gender,
                F.when(word.rlike("[aeаяαάηή]$"), "female").otherwise("male"),
            )
            surname_trait = F.when(
                word.rlike("[аяαάηήυύ]$"), "female_surname"
            ).otherwise("surname")
            trait = F.when(
                word == last_word, F.coalesce(known_gender, surname_trait)
            ).otherwise(given_name_trait)
            return F.struct(word.alias("word"), trait.alias("trait"))

        return F.transform(
            F.filter(words, lambda word: ~word.isin(_TITLES) & (F.length(word) > 1)),
            classify_word,
        )

    matches = F.array_distinct(F.regexp_extract_all(text, F.lit(_PERSON), 0))
    return F.array_distinct(
        F.flatten(
            F.transform(
                matches, lambda match: let(F.split(match, r"\.? "), classify_words)
            )
        )
    )


def generate_name(
    name: Column,
    trait: Column,
    attempt: Column,
    keyed_index: Callable[[Column, Column], Column],
) -> Column:
    """Generate a pseudonym with the same script and trait: a common name first, then longer synthetic ones on retry.

    ``keyed_index(position, n)`` returns a keyed pseudorandom integer below n for each position.
    """

    def get_choices(selector: Callable[[ScriptNames], dict[str, str] | str]) -> Column:
        def get_word_list(script: ScriptNames) -> Column:
            lists = selector(script)
            if isinstance(lists, str):
                return F.lit(lists)
            return F.coalesce(
                *(F.when(trait == key, words) for key, words in lists.items()),
                F.lit(lists["surname"]),
            )

        by_script = (
            F.when(name.rlike(rf"^\p{{Is{key}}}"), get_word_list(script))
            for key, script in SCRIPTS.items()
        )
        return F.split(F.coalesce(*by_script, get_word_list(SCRIPTS["Latin"])), " ")

    def choose(
        selector: Callable[[ScriptNames], dict[str, str] | str], position: Column
    ) -> Column:
        return let(
            get_choices(selector),
            lambda words: F.get(words, keyed_index(position, F.size(words))),
        )

    stem = F.transform(
        F.sequence(F.lit(1), attempt + 1),
        lambda position: choose(lambda script: script.syllables, position),
    )
    synthetic_name = F.initcap(
        F.concat(
            F.array_join(stem, ""), choose(lambda script: script.endings, F.lit(0))
        )
    )
    return F.when(
        attempt == 0, choose(lambda script: script.names, F.lit(0))
    ).otherwise(synthetic_name)
