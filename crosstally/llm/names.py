"""Reference data for personal names: common given names, titles and surname suffixes."""

import re
import unicodedata

FEMALE, MALE = "female", "male"

# Common given names by script and gender. Each name appears in only one list.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        Alice Amelia Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Greta
        Hannah Helga Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret
        Maria Marie Mary Monika Olivia Patricia Priya Sarah Sophie Susan
    """.split(),
    (
        "LATIN",
        MALE,
    ): """
        Ahmed Andrew Antonio Carlos Charles Daniel David Diego François George Hans Henry Jacques
        James Javier John José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael Miguel Omar Paul
        Peter Pierre Rahul Richard Robert Stefan Thomas William
    """.split(),
    (
        "CYRILLIC",
        FEMALE,
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия
    """.split(),
    (
        "CYRILLIC",
        MALE,
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей
    """.split(),
    ("GREEK", FEMALE): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("GREEK", MALE): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
GROUP_BY_NAME = {
    name.lower(): group for group, names in GIVEN_NAMES.items() for name in names
}

# Honorifics and form field labels, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        ["Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Sra"], FEMALE
    ),
    **dict.fromkeys(["Herr", "Monsieur", "Mr", "Señor", "Sr"], MALE),
    **dict.fromkeys(["Dr", "Prof"], None),
    **dict.fromkeys(["Cardholder:", "Full name:", "Last name:", "Surname:"], None),
    "госпожа": FEMALE,
    "господин": MALE,
}
# Particles that can precede a surname.
PARTICLES = "al bin da de del della den der di dos du la le ten ter van von".split()

# Consonants, vowels and given-name suffixes by gender, used to generate synthetic names.
LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprt", "aeiou", {FEMALE: "a", MALE: "o"}),
    "CYRILLIC": ("бгдзклмпрст", "аеиоу", {FEMALE: "а", MALE: "ий"}),
    "GREEK": ("βγδκλμνπρτ", "αειο", {FEMALE: "α", MALE: "ος"}),
}

# Suffixes that mark gender and grammatical case in Slavic and Greek surnames.
_SURNAME_SUFFIX_PATTERN = re.compile(
    "(?<=...)([oe]va?|[cs]k[ai]|([оеё]в|[иы]н)(а|е|у|ой|ым)?|[сц]к(ий|ая|ой|ого)|ο[ςυ]|[αη]ς?)$"
)


def stem_surname(surname: str) -> str:
    """Strip the gender or case suffix from a surname, leaving the stem shared by a family."""
    return _SURNAME_SUFFIX_PATTERN.sub("", surname)


def detect_script(letter: str) -> str:
    """Return the Unicode script of a letter, such as `LATIN`."""
    return unicodedata.name(letter, "").partition(" ")[0]
