"""Transliterate single characters to ASCII, mostly based on their Unicode names.

Where the pronunciation depends on neighbouring characters, the result contains one of the placeholders below, which
``operators.transliteration`` then resolves.
"""

import os
import re
import unicodedata
import zipfile
from collections.abc import Mapping
from functools import cache
from pathlib import Path

import pyspark

# Placeholders for an Indic consonant's inherent "a", a sign that suppresses it, a small kana, and the sokuon (doubler).
INHERENT_VOWEL = "\ue000"
SILENCER = "\ue001"
SMALL_KANA = "\ue002"
DOUBLER = "\ue003"

# Conventional transliterations for alphabets whose letter names aren't phonetic, and for some punctuation.
_ALPHABETS = {
    "αβγδεζηθικλμνξοπρσςτυφχψω": "a b g d e z e th i k l m n x o p r s s t y ph ch ps o",
    "абвгґдђеєжзиіјклљмнњопрстћуфхцчџшщъыьэюя": (
        "a b v g g d dj e ye zh z i i j k l lj m n nj o p r s t c u f kh ts ch dzh sh shch ' y ' e yu ya"
    ),
    "אבגדהוזחטיךכלםמןנסעףפץצקרשת": "' b g d h v z h t y k k l m m n n s ' p p ts ts q r sh t",
    "ءابةتثجحخدذرزسشصضطظعغفقكلمنهوىي": "' a b h t th j h kh d dh r z s sh s d t z ' gh f q k l m n h w a y",
    "ðþıŋə«»„‚‹›⁄·•¿¡、。−÷±©®": "d th i ng e << >> \" ' < > / . * ? ! , . - / +/- (c) (r)",
}
_LETTER_TRANSLITERATIONS = dict(
    zip("".join(_ALPHABETS), " ".join(_ALPHABETS.values()).split(), strict=True)
)
# Kana whose Hepburn romanization differs from their Unicode name.
_HEPBURN = {
    "si": "shi",
    "ti": "chi",
    "tu": "tsu",
    "hu": "fu",
    "zi": "ji",
    "di": "ji",
    "du": "zu",
}
_INDIC_SCRIPTS = "devanagari bengali gurmukhi gujarati oriya tamil telugu kannada malayalam myanmar khmer".split()


@cache
def han_readings() -> dict[str, str]:
    """Load the toneless Mandarin reading of each ideograph from the ICU library bundled with Spark."""
    readings = {}
    spark_home = os.environ.get("SPARK_HOME") or Path(pyspark.__file__).parent
    for jar_path in Path(spark_home, "jars").glob("icu4j*.jar"):
        with zipfile.ZipFile(jar_path) as archive:
            rules = b"".join(
                archive.read(name)
                for name in archive.namelist()
                if name.endswith("translit/root.res")
            )
        pattern = r"(?<=;)\[?([\u3400-\u9fff\U00020000-\U0003ffff-]+)\]?→([a-zà-\u036f\u1e3f]+)(?=;)"
        for ideographs, reading in re.findall(
            pattern, rules.decode("utf-16-be", "ignore")
        ):
            ascii_reading = (
                unicodedata.normalize("NFD", reading).encode("ascii", "ignore").decode()
            )
            for first, last in re.findall("(.)(?:-(.))?", ideographs):
                readings.update(
                    dict.fromkeys(
                        map(chr, range(ord(first), ord(last or first) + 1)),
                        ascii_reading,
                    )
                )
    return readings


def _transliterate_indic(name: str, sound: str) -> str:
    sound = re.sub(r"(.)\1+", r"\1", sound)
    if " letter " in name:
        return re.sub(r"(?<=[^aeiou])a$", INHERENT_VOWEL, sound)
    if " vowel sign " in name:
        return SILENCER + sound
    return {
        "virama": SILENCER,
        "anusvara": "n",
        "candrabindu": "n",
        "visarga": "h",
    }.get(sound, "")


def transliterate_character(character: str, readings: Mapping[str, str]) -> str:
    """Transliterate a character phonetically, falling back to its Unicode name so that symbols remain distinct."""
    name = unicodedata.name(character, f"u+{ord(character):x}").lower()
    words = name.partition(" with ")[0].split()
    category = unicodedata.category(character)
    script = words[0]
    sound = words[-1]
    base = unicodedata.normalize("NFD", character)[0]
    if base.isascii() and category[0] == "L" or character.isascii():
        return base
    if base in _LETTER_TRANSLITERATIONS:
        return _LETTER_TRANSLITERATIONS[base]
    if character in readings:
        return f" {readings[character]} "
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category == "Pd" or character.isspace():
        return "-" if category == "Pd" else " "
    if script in _INDIC_SCRIPTS and category[0] in "LM":
        return _transliterate_indic(name, sound)
    if script in ("hiragana", "katakana") and category == "Lo":
        return (
            (DOUBLER if sound == "tu" else SMALL_KANA + sound)
            if "small" in words
            else _HEPBURN.get(sound, sound)
        )
    if script == "thai" and (category == "Lo" or "sara" in words):
        return (
            sound.replace("maimuan", "ai").replace("maimalai", "ai")
            if "sara" in words
            else words[2].rstrip("o")
        )
    if category in ("Mn", "Mc", "Me", "Lm", "Cc", "Cf"):
        return ""
    if "syllable" in words:
        return sound
    if "letter" in words:
        # In most alphabets, a letter's name starts with its sound.
        return re.match("[^aeiou]+|.", sound)[0]
    return f" [{name}] "
