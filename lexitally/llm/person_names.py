"""Reference data for detecting and generating personal names in Latin, Cyrillic and Greek scripts."""

import unicodedata
from dataclasses import dataclass

FEMALE, MALE, UNGENDERED, SURNAME = NAME_KINDS = (
    "female_name",
    "male_name",
    "given_name",
    "surname",
)


@dataclass(frozen=True)
class Script:
    """A script's common given names, letters for generating syllables, and typical name suffixes, all lowercase."""

    given_names: dict[str, list[str]]
    consonants: str
    vowels: str
    endings: dict[str, list[str]]
    female_surname_endings: tuple[str, ...] = ()


SCRIPTS = {
    "LATIN": Script(
        {
            FEMALE: """alice amanda anna barbara camille carmen charlotte claire elizabeth emily emma fatima hannah
                isabel jane jennifer jessica julia katharina laura linda lucía margaret maria maría marie mary
                monika nathalie olivia patricia priya sabine sarah sofía sophie susan ursula""".split(),
            MALE: """ahmed alejandro andrew antonio carlos charles christopher daniel david françois george hans
                jacques james javier john josé joseph juan jürgen klaus matthew michael miguel mohammed nicolas
                paul peter pierre rahul richard robert stefan thomas william wolfgang""".split(),
        },
        "bdfghklmnprstv",
        "aeiou",
        {
            FEMALE: ["na", "lia", "ra", "tte", "ssa"],
            MALE: ["n", "rio", "nus", "ld", "rt"],
            UNGENDERED: ["n", "ri", "sey"],
            SURNAME: ["son", "ner", "ton", "rez", "mont", "ley"],
        },
    ),
    "CYRILLIC": Script(
        {
            FEMALE: "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел пётр сергей".split(),
        },
        "бвгдзклмнпрст",
        "аеиоу",
        {
            FEMALE: ["на", "лия", "ра"],
            MALE: ["мир", "слав", "рий"],
            UNGENDERED: ["ша", "ня"],
            SURNAME: ["нов", "рев", "лин"],
        },
        ("ова", "ева", "ина", "ая"),
    ),
    "GREEK": Script(
        {
            FEMALE: "αικατερίνη άννα βασιλική δήμητρα ειρήνη ελένη μαρία σοφία".split(),
            MALE: "γεώργιος γιάννης γιώργος δημήτρης ιωάννης κωνσταντίνος νίκος παναγιώτης".split(),
        },
        "βγδκλμνπρτφ",
        "αειο",
        {
            FEMALE: ["νία", "λίνα"],
            MALE: ["νίκος", "λής"],
            UNGENDERED: ["λι"],
            SURNAME: ["πουλος", "δάκης", "τίδης"],
        },
        ("πούλου", "άκη", "ου"),
    ),
}

KIND_OF_GIVEN_NAME = {
    name: kind
    for script in SCRIPTS.values()
    for kind, names in script.given_names.items()
    for name in names
}

# Honorifics that precede a name, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа госпожа Κυρία κυρία".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "Mr Herr Monsieur Señor Господин господин Κύριος κύριος".split(), MALE
    ),
    **dict.fromkeys("Dr Prof".split(), UNGENDERED),
}


def detect_script(name: str) -> Script:
    """Return the script of the name's first letter, falling back to Latin for unsupported scripts."""
    return SCRIPTS.get(unicodedata.name(name[0], "LATIN").split()[0], SCRIPTS["LATIN"])
