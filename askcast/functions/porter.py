"""Porter stemmer, from M. F. Porter, "An algorithm for suffix stripping" (1980).

Implements the rules as published, without later amendments. Every character other than a, e, i, o,
u and y counts as a consonant.
"""

# Suffix-to-replacement mappings for steps 1a, 2, 3 and 4 of the paper.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _cv_pattern(word: str) -> str:
    """Map each vowel in the word to ``v`` and each consonant to ``c``."""
    pattern = []
    letter_type = ""
    for letter in word:
        letter_type = (
            "v" if letter in "aeiou" or (letter == "y" and letter_type == "c") else "c"
        )
        pattern.append(letter_type)
    return "".join(pattern)


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Check for a short one-syllable word like ``hop``, where a final ``e`` is kept or restored."""
    pattern = _cv_pattern(word)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )


def _suffix_step(replacements: dict[str, str], min_measure: int):
    """Build a step that replaces the longest matching suffix if the stem meets ``min_measure``."""
    suffixes = tuple(sorted(replacements, key=len, reverse=True))

    def replace_suffix(word: str) -> str:
        if not word.endswith(suffixes):
            return word
        suffix = next(filter(word.endswith, suffixes))
        base = word.removesuffix(suffix)
        if _measure(base) < min_measure or (
            suffix == "ion" and not base.endswith(("s", "t"))
        ):
            return word
        return base + replacements[suffix]

    return replace_suffix


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base[-2:] == base[-1] * 2 and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if base.endswith(("at", "bl", "iz")) or _is_short(base) else base


def _replace_final_y(word: str) -> str:
    return (
        word[:-1] + "i"
        if word.endswith("y") and "v" in _cv_pattern(word[:-1])
        else word
    )


def _strip_final_e_and_double_l(word: str) -> str:
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


_STEPS = (
    _suffix_step(PLURALS, min_measure=0),
    _strip_participle,
    _replace_final_y,
    _suffix_step(STEP2_SUFFIXES, min_measure=1),
    _suffix_step(STEP3_SUFFIXES, min_measure=1),
    _suffix_step(STEP4_SUFFIXES, min_measure=2),
    _strip_final_e_and_double_l,
)


def stem(word: str) -> str:
    """Stem a lowercase word. Words of one or two characters are returned unchanged."""
    if len(word) > 2:
        for step in _STEPS:
            word = step(word)
    return word
